"""Test Merkle manifests against a list-based reference tree, using synthetic documents."""

import zlib
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import isnull, lit

from rollcall.llm import queries
from rollcall.llm.merkle import FIELDS, LANE_LEAVES, LINK_COLUMNS, MerkleManifest
from rollcall.sources.folders import Folder
from tests.llm.corpus import make_edge_case_records, stored
from tests.support import to_multiset, rows


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(record: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in record
        )
    )


def reference_merkle_proof(
    nodes: list[str], index: int, path_hash: str, fanout: int
) -> tuple[str, str, str]:
    """Return the root, the proof for the node at `index`, and the root recomputed from `path_hash`."""
    proof = ""
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        index, offset = divmod(index, fanout)
        left = groups[index][:offset]
        right = groups[index][offset + 1 :]
        proof = "".join([proof, *left, *right])
        path_hash = digest(*left, path_hash, *right)
        nodes = [digest(*group) for group in groups]
    return nodes[0], proof, path_hash


def reference_audit(records: list[tuple], tamper, fanout: int = 16) -> list[tuple]:
    def sort_key(record):
        doc_id, source = record[:2]
        source_key = source is not None, (source or "").encode()
        return *source_key, doc_id is not None, doc_id or 0, leaf_of(record)

    source_groups = [
        list(group)
        for _, group in groupby(sorted(records, key=sort_key), lambda row: row[1])
    ]
    leaves = [
        [leaf_of(record) for record in source_records]
        for source_records in source_groups
    ]
    subroots = [reference_merkle_proof(nodes, 0, "", fanout)[0] for nodes in leaves]
    audit_rows = []
    for source_idx, source_records in enumerate(source_groups):
        for leaf_idx, record in enumerate(source_records):
            claimed_leaf = leaf_of(tamper(record))
            subroot, lower_proof, path_hash = reference_merkle_proof(
                leaves[source_idx], leaf_idx, claimed_leaf, fanout
            )
            root, upper_proof, path_hash = reference_merkle_proof(
                subroots, source_idx, path_hash, fanout
            )
            manifest_fields = (
                record[0],
                leaf_of(record),
                subroot,
                root,
                lower_proof + upper_proof,
            )
            audit_rows.append((*manifest_fields, path_hash, path_hash == root))
    return audit_rows


def table(spark, records):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    conflicting_columns = dict.fromkeys(
        [*LINK_COLUMNS, "name", "tree", "leaf_no"], lit("other")
    )
    return spark.createDataFrame(records, schema).withColumns(conflicting_columns)


def test_audit_handles_edge_case_rows_and_varying_tree_heights(spark, output):
    def tamper(record):
        return (*record[:4], "changed") if record[0] in (1, 2, 8, 300, 904) else record

    # The last two sources sort differently in UTF-8 and UTF-16.
    sizes = {
        "": 1,
        "a": 1,
        "b": 5,
        "c": 6,
        "hot": 2 * LANE_LEAVES,
        "～": 1,
        "\U0001f4f7": 2,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    records = [(i, source, "é", i, f"text {i}") for i, source in enumerate(sources)]
    records += [
        (doc_id, None, None, None, text) for doc_id, text in make_edge_case_records()
    ]

    manifest = MerkleManifest(Folder(spark, output)).build(
        table(spark, records), fanout=5
    )
    audit_df = manifest.audit(table(spark, list(map(tamper, records))))

    assert rows(audit_df) == to_multiset(reference_audit(records, tamper, fanout=5))
    assert rows(audit_df.filter("NOT verified"), "doc_id") == to_multiset(
        zip((1, 2, 8, 300, 904))
    )


def test_persisted_manifest_detects_deleted_modified_and_added_documents(spark, output):
    records = [(doc_id, "only", "en", 4, "text") for doc_id in range(3)]
    MerkleManifest(Folder(spark, output)).build(table(spark, records))
    current_df = table(
        spark, [records[0], (1, "only", "de", 4, "text"), (7, "only", "en", 3, "new")]
    )

    reopened = MerkleManifest(Folder(spark, output))

    audit_df = reopened.audit(current_df).select(
        "doc_id", "verified", isnull("folded_root"), "subroot"
    )
    root = digest(*map(leaf_of, records))
    expected = [(0, True, False), (1, False, False), (2, False, True)]
    assert rows(audit_df) == to_multiset((*row, root) for row in expected)
    assert rows(reopened.unlisted(current_df)) == to_multiset([(1,), (7,)])


@pytest.mark.parametrize("records", [[], [(5, None, None, None, None)]])
def test_single_leaf_is_root_and_empty_tree_has_no_root(spark, output, records):
    docs = table(spark, records)

    audit_df = MerkleManifest(Folder(spark, output)).build(docs).audit(docs)

    assert rows(audit_df) == to_multiset(reference_audit(records, tuple))


def test_query_detects_lowercased_documents(spark, small_dir):
    def tamper(record):
        should_tamper = zlib.crc32(str(record[0]).encode()) % 5 == 0 and record[4]
        return (
            (*record[:4], record[4].encode().lower().decode())
            if should_tamper
            else record
        )

    expected = reference_audit(stored(small_dir, "documents", *FIELDS), tamper)

    actual = rows(queries.tamper_audit(spark, small_dir))

    assert actual == to_multiset(
        (*row[:4], digest(row[4]), *row[5:]) for row in expected
    )
    assert {row[-1] for row in actual} == {True, False}
