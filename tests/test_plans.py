"""Physical plans: native expressions, no cartesian products, pushed filters."""

import contextlib
import datetime as dt
import io

import pytest

from ledgerloom.plans import jobs
from ledgerloom.plans.build import read_input

PLAN_QUERIES = [
    "monthly_revenue_from_raw", "silver_transactions", "agg_sales_customer", "agg_sales_country",
    "load_feed_to_landing", "file_load_audit", "check_relationships", "number_readings",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_or_cartesian(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan has {bad}"


def test_incremental_filter_reaches_scan(spark, data_root):
    landing = read_input(spark, f"{data_root}/sf0.001", "landing_txn")
    from ledgerloom.operators.incremental import incremental_filter

    text = plan_text(incremental_filter(landing, dt.datetime(2024, 12, 1)))
    assert "PushedFilters" in text and "GreaterThan(load_timestamp" in text


def test_mark_reads_one_column(spark, data_root):
    text = plan_text(jobs.high_water_mark(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<load_timestamp:timestamp_ntz>" in text


def test_word_reading_is_native(spark, data_root):
    text = plan_text(jobs.parse_amounts(spark, f"{data_root}/sf0.001"))
    assert "PythonUDF" not in text and "BroadcastHashJoin" not in text
