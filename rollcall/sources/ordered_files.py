"""Tables that are globally sorted when their files are read in path order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    format_string,
    spark_partition_id,
)

from rollcall.operators.skew import range_partition
from rollcall.sources.folders import Folder

# Part file names start with the partition ID padded to five digits. Larger IDs make longer names.
FILES_PER_DIRECTORY = 100_000


def create_ordered_writer(
    df: DataFrame,
    order: Sequence[str],
    columns: Sequence[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrameWriter:
    """Create a writer whose files, read in path order, are sorted by ``order`` with nulls first.

    Each task writes one range partition to one file and names it, so no renaming is needed
    afterwards. Rows with a hot sort key are spread across many files. With more partitions than
    ``FILES_PER_DIRECTORY``, files go into numbered ``shelf`` directories, so that all names within
    a directory have the same length. ``columns`` selects the output columns (all by default), and
    ``num_partitions`` overrides the session's number of shuffle partitions.
    """
    partition_cols = {}
    if (
        int(num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > FILES_PER_DIRECTORY
    ):
        directory_index = floor(spark_partition_id() / FILES_PER_DIRECTORY)
        partition_cols["shelf"] = format_string("%05d", directory_index)
    partitioned_df = range_partition(df, *order, tasks=num_partitions)
    sorted_df = partitioned_df.withColumns(partition_cols).sortWithinPartitions(
        *partition_cols, *order
    )
    writer = sorted_df.select(*partition_cols, *(columns or df.columns)).write
    return writer.partitionBy(*partition_cols).option("maxRecordsPerFile", 0)


def read_with_row_numbers(table: Folder) -> DataFrame:
    """Read an ordered Parquet table and add a 1-based ``row_no`` without re-sorting the rows."""
    df = table.read().select("*", "_metadata.file_path", "_metadata.row_index")
    row_offset = F.sum("count").over(Window.orderBy("file_path")) - col("count")
    file_offsets_df = (
        df.groupBy("file_path")
        .count()
        .select("file_path", row_offset.alias("rows_before"))
    )
    return (
        df.join(broadcast(file_offsets_df), "file_path")
        .withColumn("row_no", col("rows_before") + col("row_index") + 1)
        .drop("file_path", "row_index", "rows_before", "shelf")
    )
