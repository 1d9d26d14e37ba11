"""Tests that predefined queries match their reference SQL, where one is defined."""

import importlib
import pkgutil

import pytest

from rollcall import plans
from rollcall.plans import cameras, corrections, files, forecasts, streams
from tests.support import rows, run_sql


def iter_sql_queries():
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, statement in vars(module).items():
            if name.endswith("_SQL"):
                query = getattr(module, name.removesuffix("_SQL").lower())
                yield pytest.param(query, statement, id=query.__name__)


@pytest.mark.parametrize(("query", "statement"), list(iter_sql_queries()))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    result_df = query(spark, data_dir)
    expected = run_sql(data_dir, statement)

    assert result_df.columns == expected.column_names
    assert rows(result_df) == rows(expected)
    assert len(expected) > 0


@pytest.mark.parametrize(
    "query",
    [
        files.order_by_event_time,
        corrections.restate_outcomes,
        streams.stream_completion_ttl,
        streams.expire_state,
        streams.job_stream_feed_end,
        corrections.job_follow_up_missing_tiles,
        streams.stream_status_upsert,
        streams.paced_intake,
        files.job_readmit_quarantine,
        cameras.outage_incidents,
        cameras.camera_repair_plan,
        forecasts.cluster_camera_behaviour,
    ],
)
def test_empty_feeds_produce_empty_result(spark, empty_dir, query):
    assert not rows(query(spark, empty_dir))
