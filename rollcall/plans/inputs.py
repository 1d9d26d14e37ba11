"""Paths and readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators.feeds import merge_feeds
from rollcall.schemas import ARRIVAL, ARRIVAL_SCHEMA, MANIFEST, MANIFEST_SCHEMA
from rollcall.sources.scratch import ScratchFolder


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of ``table_name`` in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def line_paths(data_dir: str) -> dict[str, str]:
    """Return the path of each feed's raw lines table."""
    return {
        MANIFEST: table_path(data_dir, "manifest_lines"),
        ARRIVAL: table_path(data_dir, "arrival_lines"),
    }


def read_manifests(
    spark: SparkSession, data_dir: str, table_name: str = "manifests"
) -> DataFrame:
    """Read a table with the manifest schema."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(table_path(data_dir, table_name))


def read_arrivals(
    spark: SparkSession, data_dir: str, table_name: str = "arrivals"
) -> DataFrame:
    """Read a table with the arrival schema."""
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(table_path(data_dir, table_name))


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the typed manifests and arrivals tables."""
    return read_manifests(spark, data_dir), read_arrivals(spark, data_dir)


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both typed feeds and union them into a single event log."""
    return merge_feeds(*read_feeds(spark, data_dir))


def new_output_dir(spark: SparkSession) -> str:
    """Return a new temporary output directory that lasts for the application's lifetime."""
    return ScratchFolder(spark).path
