"""Tests that each pipeline stage removes its target records and leaves the rest unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from rollcall.session import session_settings
from rollcall.sources.scratch import materialize
from tests.llm.corpus import documents, make_edge_case_records, prose, stored
from tests.support import to_multiset, dicts, rows, list_scratch_folders

# The insult and the password are synthetic test data.
TOXIC_DOCS = [
    (doc_id, f"{prose(doc_id, 60)} grumbleworth") for doc_id in range(100, 130)
]
CLEAN_DOCS = [(doc_id, prose(doc_id, 60)) for doc_id in range(100)]
BENCHMARK_ITEM = prose(500, 30)
NEAR_DUPLICATE_DOC = (200, prose(0, 60).replace(" the ", "\nTHE "))
CONTAMINATED_DOC = (201, f"{prose(201, 60)} {BENCHMARK_ITEM}")
DOC_WITH_SECRET = (202, f"{prose(202, 60)} password=made-up")


@pytest.fixture(scope="module")
def side_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("side_tables")
    labels = {
        "doc_id": range(120),
        "toxic": [int(doc_id >= 100) for doc_id in range(120)],
    }
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def run_pipeline_stages(spark, docs_df, data_dir):
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return results


def test_each_stage_changes_only_its_target_records(spark, side_tables):
    records = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        NEAR_DUPLICATE_DOC,
        CONTAMINATED_DOC,
        DOC_WITH_SECRET,
        *make_edge_case_records(),
    ]

    *filtered_dfs, mixed_df = run_pipeline_stages(
        spark, documents(spark, records), side_tables
    )

    stage_rows = [rows(df, "doc_id", "text") for df in filtered_dfs]
    duplicates = [
        NEAR_DUPLICATE_DOC,
        *(make_edge_case_records()[index] for index in (1, 2, 5, 9)),
    ]
    removed = [before - after for before, after in zip(stage_rows, stage_rows[1:])]
    assert removed == [
        to_multiset(TOXIC_DOCS),
        to_multiset(duplicates),
        to_multiset([CONTAMINATED_DOC]),
        to_multiset([DOC_WITH_SECRET]),
    ]
    assert stage_rows[-1] - stage_rows[0] == to_multiset(
        [(202, f"{prose(202, 60)} [REDACTED]")]
    )
    assert all(df.dtypes == filtered_dfs[0].dtypes for df in filtered_dfs)
    word_count = sum(len((text or "").split()) for _, text in stage_rows[-1])
    assert (
        abs(sum(len(row["text"].split()) for row in dicts(mixed_df)) - 1.5 * word_count)
        <= 0.5
    )


def test_stages_are_deterministic_under_task_retries(spark, side_tables):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure that is made up for the test")

    docs_df = documents(
        spark,
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            NEAR_DUPLICATE_DOC,
            CONTAMINATED_DOC,
            DOC_WITH_SECRET,
        ],
    )
    for _, stage in corpus_pipeline.STAGES:
        retried_df = stage(
            spark, docs_df.mapInArrow(fail_first_attempt, docs_df.schema), side_tables
        )
        docs_df = materialize(stage(spark, docs_df, side_tables))

        assert rows(retried_df) == rows(docs_df)


def test_persistent_ledger_skips_secret_scan_on_rerun(spark, side_tables, tmp_path):
    docs_df = documents(spark, [CLEAN_DOCS[0], DOC_WITH_SECRET])

    with session_settings(
        spark, {corpus_pipeline.SECRET_LEDGER_CONF_KEY: str(tmp_path)}
    ):
        runs = [
            rows(corpus_pipeline.remove_secrets(spark, docs_df, side_tables))
            for _ in range(2)
        ]

    assert runs[0] == runs[1] != rows(docs_df)
    assert [batch.name for batch in tmp_path.glob("batch=*")] == ["batch=1"]


def test_all_stages_handle_empty_input(spark, side_tables):
    assert run_pipeline_stages(spark, documents(spark, []), side_tables)[-1].isEmpty()


def test_pipeline_end_to_end(spark, small_dir):
    folders_before = list_scratch_folders(spark)

    mixed = corpus_pipeline.run(spark, small_dir).toArrow()

    assert len(list_scratch_folders(spark) - folders_before) == 1
    doc_ids = set(rows(mixed, "doc_id"))
    assert mixed.column_names == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "epoch",
    ]
    assert doc_ids and doc_ids < set(stored(small_dir, "documents", "doc_id"))
    assert max(rows(mixed, "text", "epoch").values()) == 1
    assert all(row["n_chars"] == len(row["text"]) for row in dicts(mixed))
