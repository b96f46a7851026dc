"""Operators on small tables built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import calendar as cal
from ledgerloom.operators import marts, warehouse as wh
from ledgerloom.operators.dedup import keep_latest, resolve_duplicate_keys
from ledgerloom.operators.incremental import incremental_filter, incremental_merge, read_mark
from ledgerloom.operators.landing import landing_upsert
from ledgerloom.schemas import FEED_SCHEMA, LANDING_SCHEMA

T0 = dt.datetime(2024, 7, 1)
T1 = dt.datetime(2025, 1, 1)
T2 = dt.datetime(2025, 7, 1)


def landing_row(tid, qty=1.0, price="10", tax="1", email="a@example.com", date="2024-04-03", ts=T0):
    # Made-up customer for the test.
    return (tid, 1.0, date, "1", "Prod", qty, price, tax, "Ann", "Lee", email, "+1-555-0100",
            "USA", "Town", ts)


def test_keep_latest_is_deterministic(spark):
    df = spark.createDataFrame(
        [("k", 1, "b"), ("k", 2, None), ("k", 2, "a"), ("j", None, "z"), ("j", None, None)],
        "key string, ord int, v string",
    )
    for parts in (1, 3, 7):
        out = sorted(keep_latest(df.repartition(parts), ["key"], ["ord"]).collect())
        assert [tuple(r) for r in out] == [("j", None, "z"), ("k", 2, "a")]
    with pytest.raises(Exception):
        keep_latest(df, ["key"], ["ord"], on_duplicate="raise").collect()


def test_resolve_duplicate_keys_prefers_latest_file(spark):
    rows = [
        ("12", None, "2024-01-01", "1", "P", 1.0, "5", "1", "A", "B", "e", "p", "c", "t", "f1", T1),
        ("12", None, "2024-01-01", "1", "P", 2.0, "5", "1", "A", "B", "e", "p", "c", "t", "f2", T2),
        ("T12", None, "2024-01-01", "1", "P", 3.0, "NA", "1", "A", "B", "e", "p", "c", "t", "f1", T1),
        ("T12", None, "2024-01-01", "1", "P", 3.0, "NA", "1", "A", "B", "e", "p", "c", "t", "f1", T1),
        (None, None, "2024-01-01", "1", "P", 3.0, "NA", "1", "A", "B", "e", "p", "c", "t", "f1", T1),
    ]
    out = {r.transaction_id: r for r in resolve_duplicate_keys(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    assert set(out) == {"12", "T12"}
    assert out["12"].quantity == 2.0
    assert out["T12"].price is None


def test_merge_twice_equals_once(spark):
    target = spark.createDataFrame([landing_row("a"), landing_row("b")], LANDING_SCHEMA)
    delta = spark.createDataFrame([landing_row("b", qty=None, ts=T1), landing_row("c", ts=T1)], LANDING_SCHEMA)
    once = incremental_merge(target, delta, ["transaction_id"])
    twice = incremental_merge(once, delta, ["transaction_id"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.transaction_id: r.quantity for r in once.collect()} == {"a": 1.0, "b": None, "c": 1.0}
    assert incremental_merge(None, delta, ["transaction_id"]).count() == 2


def test_two_run_scenario(spark):
    """Run 1 loads a to d; run 2 changes a, b and c and adds e."""
    dates = {"a": "2024-01-01", "b": "2024-01-02", "c": "2024-01-03", "d": "2024-01-04", "e": "2024-01-05"}
    run1 = spark.createDataFrame(
        [landing_row("a", date=dates["a"]), landing_row("b", qty=None, date=dates["b"]),
         landing_row("c", date=dates["c"]), landing_row("d", date=dates["d"])], LANDING_SCHEMA)
    batch = spark.createDataFrame(
        [landing_row("a", price="12", tax=None, date=dates["a"]), landing_row("b", qty=3.0, date=dates["b"]),
         landing_row("c", email="new@example.com", date=dates["c"]), landing_row("e", date=dates["e"])],
        LANDING_SCHEMA).drop("load_timestamp")
    landing2 = landing_upsert(run1, batch, T2)
    silver1 = wh.silver_transactions(run1, T1)
    silver2 = incremental_merge(
        silver1, wh.silver_transactions(incremental_filter(landing2, read_mark(silver1)), T2), ["transaction_id"])
    fact = wh.transaction_fct(silver2, T2)
    quarantine = incremental_merge(wh.missing_quantity(run1), wh.missing_quantity(landing2), ["transaction_id"])
    assert landing2.count() == 5
    assert silver2.count() == 6 and fact.count() == 6
    assert quarantine.count() == 1
    assert wh.customer_dim(silver2, T2).count() == 2


def test_upsert_keeps_absent_columns(spark):
    target = spark.createDataFrame([landing_row("a", tax="7")], LANDING_SCHEMA)
    batch = spark.createDataFrame([("a", "9"), ("z", "3")], "transaction_id string, price string")
    out = {r.transaction_id: r for r in landing_upsert(target, batch, T2).collect()}
    assert out["a"].price == "9" and out["a"].tax == "7" and out["a"].product_name == "Prod"
    assert out["z"].price == "3" and out["z"].tax is None and out["z"].load_timestamp == T2


def test_revenue_rounding_and_null_groups(spark):
    df = spark.createDataFrame(
        [("g", 3, 1.005), ("h", None, 2.0), ("h", 1, None), ("n", -2, 1.5), ("n", 1, 0.25)],
        "g string, quantity int, price double",
    )
    out = {r.g: r.revenue for r in marts.rounded_revenue(df, ["g"]).collect()}
    assert out == {"g": Decimal("3.02"), "h": None, "n": Decimal("-2.75")}


def test_calendar(spark):
    dim = cal.date_dim(spark)
    assert dim.count() == 11323
    rows = {r.date: r for r in dim.where(F.col("date").isin(dt.date(2021, 1, 1), dt.date(2024, 12, 30))).collect()}
    assert rows[dt.date(2021, 1, 1)].day_of_week == "Friday" and rows[dt.date(2021, 1, 1)].week_of_year == 1
    assert rows[dt.date(2024, 12, 30)].day_of_week == "Monday" and rows[dt.date(2024, 12, 30)].week_of_year == 53
    assert dim.where(F.col("date").isNull()).count() == 1


def test_undated_sale_in_customer_and_country_marts_only(spark):
    base = [landing_row("a", date="2024-01-01"), landing_row("b", date="unknown")]
    silver = wh.silver_transactions(spark.createDataFrame(base, LANDING_SCHEMA), T1)
    fact, dim = wh.transaction_fct(silver, T1), cal.date_dim(spark)
    monthly = marts.agg_sales_monthly(fact, dim).collect()
    assert len(monthly) == 1 and monthly[0].monthly_revenue == Decimal("10.00")
    customer = marts.agg_sales_customer(fact, wh.customer_dim(silver, T1)).collect()
    assert customer[0].revenue == Decimal("20.00")
    country = marts.agg_sales_country(fact, wh.location_dim(silver, T1)).collect()
    assert country[0].monthly_revenue == Decimal("20.00")


def test_silver_raise_modes(spark):
    rows = [landing_row("a"), landing_row("b", ts=T1)]
    landing = spark.createDataFrame(rows, LANDING_SCHEMA)
    assert wh.silver_transactions(landing, T2).count() == 1
    with pytest.raises(Exception):
        wh.silver_transactions(landing, T2, on_duplicate="raise").collect()
    bad_date = spark.createDataFrame([landing_row("c", date="31-02-2024")], LANDING_SCHEMA)
    assert wh.silver_transactions(bad_date, T2).first().transaction_date is None
    with pytest.raises(Exception):
        wh.silver_transactions(bad_date, T2, on_error="raise").collect()


def test_latest_rows_without_quantity(spark):
    from ledgerloom.schemas import FEED_SCHEMA
    from ledgerloom.streaming.feed_stream import latest_without_quantity

    def row(i, file, quantity, price):
        return {f.name: None for f in FEED_SCHEMA} | {"transaction_id": i, "source_file": file, "quantity": quantity, "price": price}

    # Compared column by column, a missing quantity is the lowest; an earlier column can still make its row the latest.
    made = [row("a", "f", None, "1"), row("a", "f", 2.0, "1"), row("a", "g", None, "1"), row("b", "f", 1.0, "1"), row("c", "f", None, "1"), row("c", "f", None, "2")]
    made += [row("d", "f", None, "1") | {"product_name": "z"}, row("d", "f", 3.0, "1") | {"product_name": "y"}]
    found = latest_without_quantity(spark.createDataFrame(made, FEED_SCHEMA)).select("transaction_id", "source_file", "price").collect()
    assert sorted(map(tuple, found)) == [("a", "g", "1"), ("c", "f", "2"), ("d", "f", "1")]
