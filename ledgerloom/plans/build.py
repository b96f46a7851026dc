"""Building the warehouse layers from a landing table or a raw feed."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import calendar as cal
from ledgerloom.operators import marts, warehouse as wh
from ledgerloom.operators.conform import split_rejects
from ledgerloom.operators.dedup import feed_missing_to_null, resolve_duplicate_keys
from ledgerloom.operators.landing import apply_feed_files
from ledgerloom.schemas import LANDING_COLUMNS

# Run times of the first and the second warehouse run.
FIRST_RUN = dt.datetime(2025, 1, 1)
SECOND_RUN = dt.datetime(2025, 7, 1)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Gold:
    fact: DataFrame
    customers: DataFrame
    products: DataFrame
    locations: DataFrame
    calendar: DataFrame


def build_gold(spark: SparkSession, silver: DataFrame, run_ts) -> Gold:
    """Fact table, the three dimensions and the calendar from silver."""
    return Gold(
        fact=wh.transaction_fct(silver, run_ts),
        customers=wh.customer_dim(silver, run_ts),
        products=wh.product_dim(silver, run_ts),
        locations=wh.location_dim(silver, run_ts),
        calendar=cal.date_dim(spark),
    )


def build_marts(gold: Gold) -> dict[str, DataFrame]:
    return {
        "agg_sales_monthly": marts.agg_sales_monthly(gold.fact, gold.calendar),
        "agg_sales_customer": marts.agg_sales_customer(gold.fact, gold.customers),
        "agg_sales_country": marts.agg_sales_country(gold.fact, gold.locations),
    }


def silver_from_landing(landing: DataFrame, run_ts=FIRST_RUN, on_error="null", on_duplicate="latest"):
    return wh.silver_transactions(wh.bronze_transactions(landing), run_ts, on_error, on_duplicate)


def feed_batches(feed: DataFrame):
    """(accepted rows, rejected rows) of a feed after missing markers are NULLed."""
    return split_rejects(feed_missing_to_null(feed))


def landing_after_feed(landing: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landing after every feed file in arrival order, rejected rows)."""
    accepted, rejected = feed_batches(feed)
    return apply_feed_files(landing.select(*LANDING_COLUMNS), accepted), rejected


def raw_feed_as_landing(feed: DataFrame) -> DataFrame:
    """A raw feed reduced to one latest row per raw id, shaped like landing.

    The arrival time stands in for the landing stamp, so that rows sharing
    a hashed key later reduce to the latest arrival, then the greatest id.
    """
    latest = resolve_duplicate_keys(feed)
    return latest.withColumn("load_timestamp", F.col("received_at")).select(*LANDING_COLUMNS)


def monthly_revenue_from_feed(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """Monthly revenue straight from a raw feed, with all cleaning applied."""
    silver = wh.silver_transactions(raw_feed_as_landing(feed), FIRST_RUN)
    fact = wh.transaction_fct(silver, FIRST_RUN)
    return marts.agg_sales_monthly(fact, cal.date_dim(spark))
