"""Test helpers for building small inputs and collecting results as plain Python values."""

import os
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from rollcall.operators.feeds import merge_feeds

NOON = datetime(2024, 5, 6, 12, tzinfo=UTC)
WAIT_S = 25 * 60


class Manifest(NamedTuple):
    seq: int
    received_at: datetime
    ts: datetime | None
    cube_id: str | None
    cameras: list[str | None] | None


class Arrival(NamedTuple):
    seq: int
    received_at: datetime
    ts: datetime | None
    camera_id: str | None


_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_INGEST_FIELDS = [("seq", pa.int64()), ("received_at", _TIMESTAMP_TYPE)]
_MANIFEST_FIELDS = [
    *_INGEST_FIELDS,
    ("ts", _TIMESTAMP_TYPE),
    ("cube_id", pa.string()),
    ("cameras", pa.list_(pa.string())),
]
_ARRIVAL_FIELDS = [*_INGEST_FIELDS, ("ts", _TIMESTAMP_TYPE), ("camera_id", pa.string())]
_LINE_FIELDS = [*_INGEST_FIELDS, ("line", pa.string())]
TABLE_SCHEMAS = {
    "manifests": _MANIFEST_FIELDS,
    "manifest_updates": _MANIFEST_FIELDS,
    "arrivals": _ARRIVAL_FIELDS,
    "arrival_backfill": _ARRIVAL_FIELDS,
    "manifest_lines": _LINE_FIELDS,
    "arrival_lines": _LINE_FIELDS,
    "cube_watchlist": [("cube_id", pa.string())],
    "orders": [("o_orderkey", pa.int64()), ("o_orderdate", pa.timestamp("us"))],
    "lineitem": [
        ("l_orderkey", pa.int64()),
        ("l_suppkey", pa.int64()),
        ("l_returnflag", pa.string()),
    ],
}


def get_sample_data_dir(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the base test time, ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def make_arrow_table(table_name: str, records: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from records using the schema of ``table_name``."""
    schema = pa.schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )


def make_df(
    spark: SparkSession, table_name: str, records: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from records using the schema of ``table_name``."""
    return spark.createDataFrame(make_arrow_table(table_name, records))


def make_feed_dfs(
    spark: SparkSession, records: list[Manifest | Arrival]
) -> tuple[DataFrame, DataFrame]:
    """Split mixed records into manifest and arrival DataFrames."""
    manifests = [record for record in records if isinstance(record, Manifest)]
    arrivals = [record for record in records if isinstance(record, Arrival)]
    return make_df(spark, "manifests", manifests), make_df(spark, "arrivals", arrivals)


def make_log_df(spark: SparkSession, records: list[Manifest | Arrival]) -> DataFrame:
    """Build a merged log DataFrame from manifest and arrival records."""
    return merge_feeds(*make_feed_dfs(spark, records))


def parse_scenario(scenario: str, second: int = 0) -> list[Manifest | Arrival]:
    """Parse a scenario into records that share an event time and are received a second apart.

    A token like ``x:a,b`` is a manifest, and a token like ``a`` is an arrival.
    """
    records = []
    for offset, token in enumerate(scenario.split()):
        common_fields = (second * 1000 + offset, at(second + offset), at(second))
        cube_id, is_manifest, cameras = token.partition(":")
        camera_ids = cameras.split(",") if cameras else []
        records.append(
            Manifest(*common_fields, cube_id, camera_ids)
            if is_manifest
            else Arrival(*common_fields, token)
        )
    return records


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(data_dir: str, table_name: str) -> list[tuple]:
    """Read a Parquet table from ``data_dir`` as a list of tuples."""
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet",
        columns=pa.schema(TABLE_SCHEMAS[table_name]).names,
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def read_feed_records(data_dir: str) -> list[Manifest | Arrival]:
    """Read the manifest and arrival records from ``data_dir``."""
    record_types = {"manifests": Manifest, "arrivals": Arrival}
    return [
        record_type(*record)
        for name, record_type in record_types.items()
        for record in read_table(data_dir, name)
    ]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a result's rows as dicts, with timestamps in UTC."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_multiset(records: Iterable[tuple]) -> Counter:
    """Convert records to a multiset, ignoring order but preserving duplicates."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in record)
        for record in records
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect a result's rows as a multiset, optionally selecting only ``columns``."""
    return to_multiset([row[name] for name in columns or row] for row in dicts(result))


def get_executed_plan(result: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_scratch_folders(spark: SparkSession) -> set[Path]:
    """List the current contents of the session's checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
