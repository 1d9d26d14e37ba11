"""Parse raw lines into typed records. These operators support batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, format_string, get, size, when

from rollcall.functions import lines as formats
from rollcall.functions.arrays import evaluate_once
from rollcall.functions.records import is_from_feed
from rollcall.schemas import MANIFEST

TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"
BAD_COUNT = "bad_count"
COUNT_OUT_OF_RANGE = "count_out_of_range"

# Number of fields before the camera list in a manifest line: timestamp, cube and count.
LEADING_FIELDS = 3


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each ``line`` of a merged log into typed columns, or set its rejection ``reason``.

    A manifest's count field gives its number of cameras, and an arrival has one; extra fields are
    ignored. With ``strict``, the query fails on the first invalid line that Spark encounters.
    """
    is_manifest = is_from_feed(MANIFEST)
    fields = col("_fields")
    timestamp = col("_time")
    count = col("_count")
    reason = (
        when(
            size(fields) <= when(is_manifest, LEADING_FIELDS).otherwise(1),
            TOO_FEW_FIELDS,
        )
        .when(timestamp.isNull(), BAD_TIMESTAMP)
        .when(is_manifest & count.isNull(), BAD_COUNT)
        .when(
            is_manifest & ~count.between(0, size(fields) - LEADING_FIELDS),
            COUNT_OUT_OF_RANGE,
        )
    )
    split_fields = evaluate_once(_fields=formats.split_line())
    typed_fields = evaluate_once(
        _time=formats.parse_time(get(fields, 0)),
        _count=when(is_manifest, formats.parse_count(get(fields, 2))),
    )
    validated = (
        lines.select("*", split_fields)
        .select("*", typed_fields)
        .withColumn("reason", when(fields.isNotNull(), reason))
    )
    is_valid = col("reason").isNull()
    if strict:
        error_message = format_string(
            "%s line %s is invalid (%s): %s", "feed", "seq", "reason", "line"
        )
        validated = validated.filter(assert_true(is_valid, error_message).isNull())
    return validated.select(
        *lines.columns,
        "reason",
        when(is_valid, timestamp).alias("ts"),
        when(is_valid & is_manifest, get(fields, 1)).alias("cube_id"),
        when(is_valid & is_manifest, F.slice(fields, LEADING_FIELDS + 1, count)).alias(
            "cameras"
        ),
        when(is_valid & ~is_manifest, get(fields, 1)).alias("camera_id"),
    )


def clear_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Prepare parsed lines for storage by keeping the raw text of rejected lines only."""
    return parsed.withColumn("line", when(col("reason").isNotNull(), col("line")))


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed records."""
    return parsed.filter(col("ts").isNotNull()).drop("line", "reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their raw text and rejection reason."""
    return parsed.filter(col("reason").isNotNull()).select(
        "feed", "seq", "line", "reason"
    )
