"""Build a Merkle manifest of a corpus and audit documents against it with inclusion proofs.

Each source has its own tree of documents, and a top tree combines the per-source roots
(*subroots*). Nodes are stored as rows with a parent link. A single recursive query follows those
links from every leaf to the root, recomputing the hashes from the document's current digest and
collecting the sibling digests that form its proof.

Three optimizations let this scale:

* Leaves are numbered by range partition, so a large source is spread across many tasks.
* Each node is replicated to every *lane* (bucket of consecutive leaves) below it. This salts the
  join key and avoids skew near the root.
* Leaves with the same parent (a *run*) have the same path to the root, so they share one row and
  its sibling digests. Each leaf's hashes are still recomputed separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    collect_list,
    concat,
    count,
    explode,
    floor,
    inline,
    isnull,
    lit,
    lower,
    octet_length,
    overlay,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from rollcall.llm.tables import join_with_auto_broadcast
from rollcall.operators.skew import skew_aware_join, scan_in_ranges, sum_before
from rollcall.session import session_settings
from rollcall.sources.folders import Folder
from rollcall.sources.scratch import ScratchFolder, materialize, scratch_scope

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16
LANE_LEAVES = 256
DIGEST_BYTES = 32
TOP_TREE = -1
LINK_COLUMNS = (
    "parent",
    "slot",
    "width",
    "subroot",
    "digest",
    "first_leaf",
    "last_leaf",
)

# Spark limits recursive CTEs to one million rows by default.
UNLIMITED_RECURSION_CONF = {"spark.sql.cteRecursionRowLimit": "-1"}

# A run's leaves occupy consecutive slots in the first step (stride 1), then share one (stride 0).
PROOF_PATH_SQL = f"""
WITH RECURSIVE climb(run, parent, slot, stride, subroot, folded, siblings) AS (
    SELECT run, parent, slot, 1, subroot, leaves.claimed, leaves[0].digest FROM {{runs}}
    UNION ALL
    SELECT /*+ MERGE(above) */
        below.run, above.parent, above.slot, 0, coalesce(below.subroot, above.subroot),
        transform(below.folded, (own, place) -> unhex(sha2(lower(hex(
            overlay(above.children, own, {DIGEST_BYTES} * (below.slot + below.stride * place) + 1)
        )), 256))),
        below.siblings
            || overlay(above.children, X'', {DIGEST_BYTES} * below.slot + 1, {DIGEST_BYTES})
    FROM climb below JOIN {{nodes}} above
        ON above.lane = below.run DIV {LANE_LEAVES} AND above.node = below.parent
)
SELECT run, subroot, folded, siblings FROM climb WHERE parent IS NULL"""


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``bytes:value``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return unhex(
        sha2(concat(*(coalesce(col, lit("-")) for col in length_prefixed)), 256)
    )


@dataclass(frozen=True)
class MerkleManifest:
    """A Merkle tree over the given document ``fields``, stored as ``leaves`` and ``nodes`` tables.

    Each row's ``parent`` references a ``node``, and ``slot`` is its index in that node's
    ``children``.
    """

    folder: Folder
    fields: Sequence[str] = FIELDS

    def build(self, docs: DataFrame, fanout: int = FANOUT) -> MerkleManifest:
        """Build the manifest of ``docs`` and commit it as the folder's next version.

        Every row becomes a leaf, including duplicates. Within a source, leaves are sorted by
        ``doc_id`` and then by digest. Each group of ``fanout`` nodes gets a parent whose digest is
        the SHA-256 of their concatenated hex digests, until one node remains. Subroots are sorted
        by source in byte order and combined the same way.

        Null ids and sources sort first, and a null field hashes differently from an empty string.
        Text of any length is hashed without being shuffled, and columns outside ``fields`` are not
        hashed. Empty input produces no root.
        """
        if fanout < 2:
            raise ValueError("a node needs room for two children")
        with self.folder.next_version().draft() as draft, scratch_scope():
            leaves, num_sources, max_width = self._numbered_leaves(docs)
            _add_parent_links(leaves, fanout, num_sources).write.parquet(
                (draft / "leaves").path
            )
            leaf_level = (draft / "leaves").read()
            source_levels = _build_upper_levels(
                leaf_level, ~_has_parent_in_top_tree(), max_width, fanout, num_sources
            )
            links = reduce(
                DataFrame.union,
                (level.select(*LINK_COLUMNS) for level in (leaf_level, *source_levels)),
            )
            top_levels = _build_upper_levels(
                links, _has_parent_in_top_tree(), num_sources, fanout, num_sources
            )
            nodes = reduce(
                DataFrame.union,
                [*source_levels, *top_levels],
                _build_parent_nodes(links.limit(0), fanout, 0),
            )
            nodes.write.parquet((draft / "nodes").path)
        return self

    def root(self) -> str | None:
        """Return the Merkle root as a hex string, or ``None`` if the corpus is empty."""
        root_dfs = (
            self._read(name).filter(isnull("parent")) for name in ("leaves", "nodes")
        )
        rows = reduce(
            DataFrame.union, (df.select(_to_hex("digest")) for df in root_dfs)
        ).collect()
        return rows[0][0] if rows else None

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify the current documents against the manifest, returning one row per leaf.

        Each row has ``doc_id``, the stored ``leaf``, ``subroot`` and ``root`` digests, and
        ``proof``, the leaf's sibling digests level by level from left to right. ``folded_root`` is
        the root recomputed from the document's current digest and the proof. ``verified`` is true
        if it equals ``root``.

        Each leaf is matched to an unchanged row if one exists, and otherwise to the row with the
        same id (null-safe) and the smallest digest. ``folded_root`` is null if no row matches.
        """
        lane_bounds = (
            floor(F.col(bound) / LANE_LEAVES) for bound in ("first_leaf", "last_leaf")
        )
        nodes = self._read("nodes").withColumn("lane", explode(sequence(*lane_bounds)))
        spark = self.folder.spark
        scratch = ScratchFolder(spark)
        with scratch_scope():
            runs = scratch.store(
                _group_leaves_into_runs(self._with_claims(self._read("leaves"), docs))
            )
        with session_settings(spark, UNLIMITED_RECURSION_CONF):
            proof_paths = materialize(spark.sql(PROOF_PATH_SQL, runs=runs, nodes=nodes))

        leaf_slot = F.col("own_slot")
        root = lit(self.root()).cast("string")
        proof = overlay(
            "siblings", lit(b""), DIGEST_BYTES * leaf_slot + 1, DIGEST_BYTES
        )
        computed_root = _to_hex(F.col("folded")[leaf_slot])
        return (
            runs.select("run", "leaves")
            .join(proof_paths.hint("merge"), "run")
            .select("subroot", "folded", "siblings", inline("leaves"))
            .select(
                "doc_id",
                _to_hex("digest").alias("leaf"),
                _to_hex("subroot").alias("subroot"),
                root.alias("root"),
                _to_hex(proof).alias("proof"),
                computed_root.alias("folded_root"),
                computed_root.eqNullSafe(root).alias("verified"),
            )
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` of each new or modified row, i.e. each row not in the manifest."""
        current_digests = docs.select("doc_id", self._digest())
        stored_digests = self._read("leaves").select("digest").distinct()
        return skew_aware_join(
            current_digests, stored_digests, ["digest"], "left_anti"
        ).select("doc_id")

    def _digest(self) -> Column:
        return leaf_digest(self.fields).alias("digest")

    def _read(self, name: str) -> DataFrame:
        return (self.folder.current_version() / name).read()

    def _numbered_leaves(self, docs: DataFrame) -> tuple[DataFrame, int, int]:
        """Return the numbered leaves, the number of sources and the largest source's leaf count."""
        source_key = coalesce(concat(lit("+"), "source"), lit("")).alias("source")
        hashed = materialize(docs.select(source_key, "doc_id", self._digest()))
        leaves = scan_in_ranges(hashed, [], hashed.columns, leaf_no=sum_before(lit(1)))
        source_sizes = hashed.groupBy("source").agg(count("*").alias("width"))
        prefix_sums = {
            "tree": sum_before(lit(1)),
            "leaves_before": sum_before(F.col("width")),
        }
        sources = materialize(
            scan_in_ranges(source_sizes, [], ["source"], **prefix_sums)
        )
        numbered_leaves = join_with_auto_broadcast(
            leaves, sources, ["source"], "inner"
        ).select(
            *("doc_id", "digest", "leaf_no", "tree", "width"),
            lit(0).alias("level"),
            (F.col("leaf_no") - F.col("leaves_before")).alias("position"),
            *(F.col("leaf_no").alias(bound) for bound in ("first_leaf", "last_leaf")),
        )
        return (
            numbered_leaves,
            *sources.agg(count("*"), zeroifnull(F.max("width"))).first(),
        )

    def _with_claims(self, leaves: DataFrame, docs: DataFrame) -> DataFrame:
        """Add a ``claimed`` column with the current digest of each leaf's matching document."""
        doc_key = coalesce(F.col("doc_id").cast("string"), lit("")).alias("name")
        current_digests = materialize(docs.select(doc_key, self._digest()))
        distinct_digests = (
            current_digests.select("digest")
            .distinct()
            .withColumn("unchanged", lit(True))
        )
        min_digests = current_digests.groupBy("name").agg(
            F.min("digest").alias("smallest")
        )
        matched = skew_aware_join(
            leaves.select("*", doc_key),
            distinct_digests.hint("merge"),
            ["digest"],
            "left",
        )
        return skew_aware_join(
            matched, min_digests.hint("merge"), ["name"], "left"
        ).withColumn(
            "claimed",
            when(F.col("unchanged"), F.col("digest")).otherwise(F.col("smallest")),
        )


def _to_hex(digests: Column | str) -> Column:
    return lower(F.hex(digests))


def _group_leaves_into_runs(leaves: DataFrame) -> DataFrame:
    """Group sibling leaves into one row per run, with the first leaf's number and parent link."""
    leaf = struct("own_slot", "doc_id", "digest", "claimed")
    run = (F.col("leaf_no") - F.col("own_slot")).alias("run")
    return leaves.groupBy(run, "parent", "subroot").agg(
        F.min("slot").alias("slot"), sort_array(collect_list(leaf)).alias("leaves")
    )


def _has_parent_in_top_tree() -> Column:
    return F.col("parent.tree") == TOP_TREE


def _add_parent_links(nodes: DataFrame, fanout: int, num_sources: int) -> DataFrame:
    """Derive each node's ``parent`` and ``slot`` from its position in a level of ``width`` nodes.

    If a level of a source tree has only one node, that node is the subroot and takes the source's
    position in the top tree.
    """
    is_subroot = (F.col("width") == 1) & (F.col("tree") != TOP_TREE)
    top_tree_values = {
        "tree": TOP_TREE,
        "level": 0,
        "position": F.col("tree"),
        "width": num_sources,
    }
    overrides = {
        name: when(is_subroot, value).otherwise(F.col(name))
        for name, value in top_tree_values.items()
    }
    parent = struct(
        "tree",
        (F.col("level") + 1).alias("level"),
        floor(F.col("position") / fanout).alias("position"),
    )
    slot = (F.col("position") % fanout).cast("int")
    subroot = when(is_subroot, F.col("digest"))
    return (
        nodes.withColumns({"subroot": subroot, "own_slot": slot, **overrides})
        .withColumns({"parent": when(F.col("width") > 1, parent), "slot": slot})
        .drop("tree", "level", "position")
    )


def _build_parent_nodes(links: DataFrame, fanout: int, num_sources: int) -> DataFrame:
    """Aggregate ``links`` into parent nodes, concatenating the child digests into ``children``."""
    digests = sort_array(collect_list(struct("slot", _to_hex("digest").alias("text"))))
    children_hex = array_join(digests["text"], "")
    nodes = links.groupBy(F.col("parent").alias("node")).agg(
        unhex(children_hex).alias("children"),
        unhex(sha2(children_hex, 256)).alias("digest"),
        ceil(F.max("width") / fanout).alias("width"),
        F.min("first_leaf").alias("first_leaf"),
        F.max("last_leaf").alias("last_leaf"),
    )
    return _add_parent_links(nodes.select("*", "node.*"), fanout, num_sources).select(
        "node", "children", *LINK_COLUMNS
    )


def _build_upper_levels(
    links: DataFrame, tree_filter: Column, max_width: int, fanout: int, num_sources: int
) -> list[DataFrame]:
    """Materialize each parent level of the trees matching ``tree_filter``, up to their roots."""
    levels = [links]
    while fanout ** (len(levels) - 1) < max_width:
        levels.append(
            materialize(
                _build_parent_nodes(levels[-1].filter(tree_filter), fanout, num_sources)
            )
        )
    return levels[1:]
