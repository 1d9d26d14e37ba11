"""Helpers for building and reading small synthetic test corpora."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba do fi gu ka le mi no pa re si to vu wa zé ön".split()
COMMON_WORDS = "the of and to in is that it".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc text_hash row data start size kept epoch severity fingerprint component_id blob spans "
    "host words taken _key_hash"
).split()


def prose(seed: int, n_words: int) -> str:
    """Generate deterministic synthetic text that compresses about as well as real prose."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples, adding columns that could collide."""
    padded = [(*record, None)[:3] for record in records]
    docs = spark.createDataFrame(padded, "doc_id long, text string, source string")
    return docs.withColumns({name: lit("other") for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_records() -> list[tuple]:
    """Return null, empty, blank and very long texts, a duplicate row, and duplicate and null IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r"),
        (904, prose(904, 30_000)),
        (905, prose(905, 120)),
        (905, prose(905, 120)),
        (906, prose(906, 120)),
        (906, prose(907, 120)),
        (None, prose(908, 120)),
        (None, None),
        (-909, "\x00 😀 İ K " + prose(909, 120)),
    ]


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def query_documents(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the documents table in a data directory."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).to_arrow_table()
