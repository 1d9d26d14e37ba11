"""Render typed records and results as lines of text."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from rollcall.functions import lines as formats
from rollcall.operators.feeds import clean_arrivals, clean_manifests, merge_feeds
from rollcall.operators.join import blocking_cameras, completed, incomplete
from rollcall.schemas import DELIVERY_ORDER


def render_feed_lines(manifests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Serialize both feeds to a ``line`` column, null for records the format cannot represent.

    Arrivals replayed after a reader restart are deduplicated.
    """
    return merge_feeds(
        clean_manifests(manifests).withColumn("line", formats.serialize_manifest()),
        clean_arrivals(arrivals)
        .select(*DELIVERY_ORDER, "ts", "camera_id")
        .distinct()
        .withColumn("line", formats.serialize_arrival()),
    )


def render_result_lines(verdicts: DataFrame) -> DataFrame:
    """Format completions, incomplete manifests and missing cameras as text, tagged by ``kind``."""

    def render(kind: str, df: DataFrame, subject_col: str, text: Column) -> DataFrame:
        return df.select(
            lit(kind).alias("kind"),
            "ts",
            col(subject_col).alias("subject_id"),
            text.alias("line"),
        )

    missing = blocking_cameras(verdicts)
    return reduce(
        DataFrame.union,
        [
            render(
                "completed", completed(verdicts), "cube_id", formats.format_completion()
            ),
            render(
                "incomplete", incomplete(verdicts), "cube_id", formats.format_manifest()
            ),
            render(
                "missing_camera", missing, "camera_id", formats.format_missing_camera()
            ),
        ],
    )
