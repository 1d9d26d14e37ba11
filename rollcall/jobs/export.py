"""Export feeds and results for downstream consumers as sorted files, samples, sketches or text."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, struct, when

from rollcall.analytics.sketches import build_daily_sketches
from rollcall.functions.records import is_from_feed
from rollcall.operators.feeds import get_latest_manifests, sample_instants
from rollcall.operators.join import check_completion_by_instant
from rollcall.operators.rendering import render_feed_lines, render_result_lines
from rollcall.schemas import ARRIVAL, DELIVERY_ORDER, FEED_TABLES, FEEDS, MANIFEST
from rollcall.session import session_settings
from rollcall.sources.folders import Folder
from rollcall.sources.ordered_files import create_ordered_writer
from rollcall.sources.scratch import materialize, materialized
from rollcall.sources.tables import CONCURRENT_WRITERS_CONF


def export_in_event_order(
    manifests: DataFrame, arrivals: DataFrame, output: str
) -> Folder:
    """Publish both feeds sorted by ``ts``, then delivery order, when files are read in name order."""
    feeds = {MANIFEST: manifests, ARRIVAL: arrivals}
    writers = {
        feed: create_ordered_writer(df, ["ts", *DELIVERY_ORDER])
        for feed, df in feeds.items()
    }
    return _publish_feeds(writers, Folder(manifests.sparkSession, output))


def export_sample(
    manifests: DataFrame,
    arrivals: DataFrame,
    output: str,
    fraction: float,
    seed: int = 0,
) -> Folder:
    """Sample a reproducible ``fraction`` of the instants and publish all their rows unchanged."""
    feeds = {MANIFEST: manifests, ARRIVAL: arrivals}
    writers = {
        feed: sample_instants(df, fraction, seed).write for feed, df in feeds.items()
    }
    return _publish_feeds(writers, Folder(manifests.sparkSession, output))


def export_lines(manifests: DataFrame, arrivals: DataFrame, output: str) -> DataFrame:
    """Publish each feed as headerless text in delivery order, suitable for replay.

    Records that cannot be serialized are written to the ``unwritable`` table. Returns ``feed``,
    ``seq`` and ``line`` for every record, with a null ``line`` for the unwritable ones.
    """
    records = render_feed_lines(manifests, arrivals)
    unwritable_record = when(
        col("line").isNull(), struct("ts", "cube_id", "cameras", "camera_id")
    )
    lines = materialize(
        records.select(
            "feed", *DELIVERY_ORDER, "line", unwritable_record.alias("record")
        )
    )
    version = Folder(manifests.sparkSession, output).next_version()
    with version.draft() as staging:
        for feed in FEEDS:
            writable = lines.filter(is_from_feed(feed) & col("line").isNotNull())
            create_ordered_writer(writable, DELIVERY_ORDER, ["line"]).text(
                (staging / FEED_TABLES[feed]).path
            )
        unwritable = lines.filter(col("line").isNull()).select(
            "feed", *DELIVERY_ORDER, "record.*"
        )
        unwritable.write.parquet((staging / "unwritable").path)
    return lines.select("feed", "seq", "line")


def export_results(manifests: DataFrame, arrivals: DataFrame, output: str) -> DataFrame:
    """Publish the join results as readable text partitioned by ``kind``, and return the lines."""
    with materialized(
        get_latest_manifests(manifests).drop(*DELIVERY_ORDER)
    ) as latest_manifests:
        lines = render_result_lines(
            materialize(check_completion_by_instant(latest_manifests, arrivals))
        )
    version = Folder(manifests.sparkSession, output).next_version()
    with version.draft() as staging, session_settings(
        lines.sparkSession, CONCURRENT_WRITERS_CONF
    ):
        lines.select("kind", "line").write.partitionBy("kind").text(staging.path)
    return lines


def export_daily_sketches(arrivals: DataFrame, output: str) -> DataFrame:
    """Publish compact daily sketches of the arrivals, and return the table.

    ``estimate_cardinality`` can query any date range of this table without rereading the feed.
    """
    version = Folder(arrivals.sparkSession, output).next_version()
    version.publish(build_daily_sketches(arrivals))
    return version.read()


def _publish_feeds(feeds: Mapping[str, DataFrameWriter], output: Folder) -> Folder:
    version = output.next_version()
    with version.draft() as staging:
        for feed, writer in feeds.items():
            writer.parquet((staging / FEED_TABLES[feed]).path)
    return version
