"""One job per published query: each takes a session and the folder that
holds the input tables (``txn_feed``, ``landing_txn``, ``feed_lines``,
``check_rules``) as ``<name>.parquet`` and returns the result DataFrame.

Jobs that must store tables write them under a fresh folder inside the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import number_words as nw
from ledgerloom.functions.amounts import amount_failure_reason, is_word_phrase, parse_amount
from ledgerloom.functions.cleaning import blank_to_null as trim_blank
from ledgerloom.functions.cleaning import quantity_to_int as to_int
from ledgerloom.functions.dates import date_failure_reason, parse_mixed_date
from ledgerloom.operators import calendar as cal
from ledgerloom.operators import marts
from ledgerloom.operators import quality as qa
from ledgerloom.operators import warehouse as wh
from ledgerloom.operators.conform import conform_landing as judge_rows
from ledgerloom.operators.dedup import feed_missing_to_null, latest_feed_version
from ledgerloom.operators.dedup import resolve_duplicate_keys as latest_per_id
from ledgerloom.operators.incremental import high_water_mark as newest_stamp
from ledgerloom.operators.incremental import incremental_filter as after_mark
from ledgerloom.operators.incremental import incremental_merge as merge_by_key
from ledgerloom.operators.incremental import load_stamp as stamp
from ledgerloom.operators.incremental import read_mark
from ledgerloom.operators.landing import landing_upsert as upsert
from ledgerloom.plans.build import (
    FIRST_RUN,
    SECOND_RUN,
    build_gold,
    build_marts,
    feed_batches,
    landing_after_feed,
    monthly_revenue_from_feed,
    read_input,
    silver_from_landing,
)
from ledgerloom.schemas import CLEANED_TEXT_COLUMNS, CSV_COLUMNS, LANDING_COLUMNS, NUMERIC_RAW_COLUMNS
from ledgerloom.session import new_run_dir
from ledgerloom.plans.pipeline import load_files_resumable
from ledgerloom.plans.pipeline import refresh_warehouse as run_refresh
from ledgerloom.sources.csv_files import read_delivered_csv, write_csv_chunks
from ledgerloom.sources.scratch import stored
from ledgerloom.sources.tables import TableStore
from ledgerloom.sources.tables import materialize_table as materialize
from ledgerloom.sources.tables import materialize_view as publish_view


def _landing(spark, data_dir) -> DataFrame:
    return read_input(spark, data_dir, "landing_txn").select(*LANDING_COLUMNS)


def _feed(spark, data_dir) -> DataFrame:
    return read_input(spark, data_dir, "txn_feed")


def _store(spark, name) -> TableStore:
    return TableStore(spark, new_run_dir(spark, name))


def _gold_from_landing(spark, data_dir, run_ts=FIRST_RUN):
    """Gold tables over silver, which is stored once so that the fact and every
    dimension read the same silver instead of recomputing it."""
    store = _store(spark, "silver")
    silver = store.write("transaction", silver_from_landing(_landing(spark, data_dir), run_ts))
    return build_gold(spark, silver, run_ts)


# --- entry point -----------------------------------------------------------


def monthly_revenue_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue straight from the raw feed (no landing table)."""
    return monthly_revenue_from_feed(spark, _feed(spark, data_dir))


# --- calendar --------------------------------------------------------------


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day with the number of silver sales dated that day."""
    silver = silver_from_landing(_landing(spark, data_dir))
    per_day = silver.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("sales"))
    spine = cal.date_spine(spark)
    joined = spine.join(per_day, spine["date"] == per_day["transaction_date"], "left")
    return joined.select("date", F.coalesce(F.col("sales"), F.lit(0)).cast("long").alias("sales"))


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every distinct sale date of silver."""
    silver = silver_from_landing(_landing(spark, data_dir))
    dates = silver.select(F.col("transaction_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    return cal.calendar_attributes(dates)


def date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored calendar, plus a stored list of sale dates it lacks."""
    store = _store(spark, "date_dim")
    calendar = store.write("date_dim", cal.date_dim(spark))
    fact = wh.transaction_fct(silver_from_landing(_landing(spark, data_dir)), FIRST_RUN)
    store.write(
        "date_dim_missing_sale_dates",
        fact.select(F.col("transaction_date").alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
        .join(calendar.select("date"), "date", "left_anti"),
    )
    return calendar


# --- joins and marts ---------------------------------------------------------


def fact_date_join(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _gold_from_landing(spark, data_dir)
    return marts.fact_date_join(g.fact, g.calendar)


def fact_customer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _gold_from_landing(spark, data_dir)
    return marts.fact_customer_join(g.fact, g.customers)


def fact_location_join(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _gold_from_landing(spark, data_dir)
    return marts.fact_location_join(g.fact, g.locations)


def rounded_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _gold_from_landing(spark, data_dir)
    return marts.rounded_revenue(g.fact, ["product_id"])


def agg_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _gold_from_landing(spark, data_dir)
    return marts.agg_sales_monthly(g.fact, g.calendar)


def agg_sales_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _gold_from_landing(spark, data_dir)
    return marts.agg_sales_customer(g.fact, g.customers)


def agg_sales_country(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _gold_from_landing(spark, data_dir)
    return marts.agg_sales_country(g.fact, g.locations)


# --- bronze and cleaning -----------------------------------------------------


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.bronze_transactions(_landing(spark, data_dir))


def missing_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of rows without quantity, written and read back."""
    store = _store(spark, "missing_quantity")
    return store.write("missing_quantity", wh.missing_quantity(wh.bronze_transactions(_landing(spark, data_dir))))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    return landing.select("transaction_id", *[trim_blank(F.col(c)).alias(c) for c in CLEANED_TEXT_COLUMNS])


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    return landing.select(
        "transaction_id",
        F.col("transaction_date").alias("raw_date"),
        parse_mixed_date(trim_blank(F.col("transaction_date"))).alias("parsed_date"),
    )


def quantity_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    return landing.select(
        "transaction_id", F.col("quantity").alias("raw_quantity"), to_int(F.col("quantity")).alias("quantity")
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    return landing.select(
        "transaction_id",
        parse_amount(trim_blank(F.col("price"))).alias("price"),
        parse_amount(trim_blank(F.col("tax"))).alias("tax"),
    )


def _amount_texts(landing: DataFrame) -> DataFrame:
    """Trimmed price and tax values of landing, one row per value."""
    return landing.select(
        F.explode(F.array(trim_blank(F.col("price")), trim_blank(F.col("tax")))).alias("value")
    ).where(F.col("value").isNotNull())


def words_to_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct number phrase of landing prices and taxes, resolved."""
    phrases = _amount_texts(_landing(spark, data_dir)).where(is_word_phrase(F.col("value"))).distinct()
    return phrases.select(F.col("value").alias("phrase"), nw.words_to_number(F.col("value")).alias("number"))


def spell_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    return landing.select("transaction_id", "quantity", nw.spell_number(F.col("quantity")).alias("reading"))


def number_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of 0 to 200,000 and how often landing amounts spell each."""
    resolved = (
        _amount_texts(_landing(spark, data_dir))
        .where(is_word_phrase(F.col("value")))
        .select(F.abs(nw.words_to_number(F.col("value"))).alias("num"))
        .where(F.col("num").isNotNull())
        .groupBy("num")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    readings = spark.range(nw.MAX_READING + 1).select(
        F.col("id").alias("num"), nw.spell_whole(F.col("id")).alias("num_reading")
    )
    joined = readings.join(resolved, "num", "left")
    return joined.select("num", "num_reading", F.coalesce(F.col("uses"), F.lit(0)).cast("long").alias("uses"))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = wh.clean_transactions(wh.bronze_transactions(_landing(spark, data_dir)))
    return cleaned.select("source_id", "transaction_id", "customer_id", "product_id", "customer_location_id")


def silver_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed sale keys produced by several landing rows, with the kept raw id."""
    cleaned = wh.clean_transactions(wh.bronze_transactions(_landing(spark, data_dir)))
    per_key = cleaned.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.struct("load_timestamp", "source_id")).alias("kept"),
    )
    repeated = per_key.where(F.col("rows") > 1)
    # Raw ids are gathered only for keys that do repeat.
    ids = cleaned.join(repeated.select("transaction_id"), "transaction_id", "left_semi")
    lists = ids.groupBy("transaction_id").agg(F.sort_array(F.collect_list("source_id")).alias("source_ids"))
    out = repeated.join(lists, "transaction_id")
    return out.select("transaction_id", "rows", "source_ids", F.col("kept.source_id").alias("kept_id"))


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present date, price and tax values of landing that cannot be read."""
    landing = _landing(spark, data_dir)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("raw_value"),
                (date_failure_reason(trim_blank(F.col(c))) if c == "transaction_date"
                 else amount_failure_reason(trim_blank(F.col(c)))).alias("reason"),
            )
            for c in ("transaction_date", "price", "tax")
        ]
    )
    stacked = landing.select(F.col("transaction_id").alias("source_id"), F.inline(entries))
    return stacked.where(F.col("reason").isNotNull())


# --- feed to landing ---------------------------------------------------------


def missing_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_missing_to_null(_feed(spark, data_dir))


def conform_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows judged against the landing schema; rejects are stored aside."""
    judged = judge_rows(feed_missing_to_null(_feed(spark, data_dir)))
    store = _store(spark, "conform_landing")
    kept = store.write("judged_feed", judged)
    store.write("landing_rejects", kept.where(F.col("reject_reason").isNotNull()))
    return kept


def resolve_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_id(_feed(spark, data_dir))


def landing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feed as one batch upserted into landing; published after the write."""
    accepted, _ = feed_batches(_feed(spark, data_dir))
    batch = latest_feed_version(accepted)
    merged = upsert(_landing(spark, data_dir), batch, SECOND_RUN)
    return _store(spark, "landing_upsert").write("landing_txn", merged)


def load_feed_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed file applied in arrival order; rejects stored with file and reason."""
    new_landing, rejected = landing_after_feed(_landing(spark, data_dir), _feed(spark, data_dir))
    store = _store(spark, "load_feed_to_landing")
    store.write("landing_rejects", rejected)
    return store.write("landing_txn", new_landing)


def incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest feed versions merged into landing by raw id, replacing whole rows."""
    delta = latest_per_id(_feed(spark, data_dir)).withColumnRenamed("received_at", "load_timestamp").drop("source_file")
    merged = merge_by_key(_landing(spark, data_dir), stored(delta.select(*LANDING_COLUMNS), "landing-delta"), ["transaction_id"])
    return _store(spark, "incremental_merge").write("landing_txn", merged)


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, rejects, distinct ids, repeats, known and new ids."""
    judged = judge_rows(feed_missing_to_null(_feed(spark, data_dir)))
    per_file = judged.groupBy("source_file").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reject_reason") == "null_key").alias("null_key"),
    )
    per_id = (
        judged.where(F.col("reject_reason").isNull())
        .groupBy("source_file", "transaction_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = _landing(spark, data_dir).select("transaction_id").withColumn("known", F.lit(1))
    ids = per_id.join(known, "transaction_id", "left").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("accepted_ids"),
        F.sum("n").alias("accepted_rows"),
        F.count_if(F.col("known") == 1).alias("known_ids"),
    )
    out = per_file.join(ids, "source_file", "left")
    store = _store(spark, "file_load_audit")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return store.write("file_load_audit", out.select(
        "source_file",
        "received_at",
        z("rows").alias("rows"),
        z("rejected").alias("rejected"),
        z("null_key").alias("null_key"),
        z("accepted_ids").alias("accepted_ids"),
        (z("accepted_rows") - z("accepted_ids")).alias("repeated_rows"),
        z("known_ids").alias("known_ids"),
        (z("accepted_ids") - z("known_ids")).alias("new_ids"),
    ))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file and reason: how many feed rows the landing checks reject."""
    judged = judge_rows(feed_missing_to_null(_feed(spark, data_dir)))
    rejected = judged.where(F.col("reject_reason").isNotNull())
    return rejected.groupBy("source_file", "reject_reason").agg(
        F.max("received_at").alias("received_at"), F.count(F.lit(1)).alias("rows")
    )


# --- checks ----------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.check_not_null(_landing(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.check_unique(_landing(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _gold_from_landing(spark, data_dir)
    return qa.check_relationships(
        g.fact,
        [
            ("customer_id", "customer_dim", g.customers, "id"),
            ("product_id", "product_dim", g.products, "id"),
            ("customer_location_id", "location_dim", g.locations, "id"),
            ("transaction_date", "date_dim", g.calendar, "date"),
        ],
    )


def warehouse_tables(spark: SparkSession, landing: DataFrame, store: TableStore, run_ts=FIRST_RUN) -> dict[str, DataFrame]:
    """Every layer of a warehouse built from ``landing``, by model name.

    Silver is stored once; the fact, dimensions and marts are lazy plans over
    the stored silver, so each is computed where a check reads it.
    """
    silver = store.write("transaction", silver_from_landing(landing, run_ts))
    g = build_gold(spark, silver, run_ts)
    tables = {
        "customer_transactions": wh.bronze_transactions(landing),
        "transaction": silver,
        "transaction_fct": g.fact,
        "customer_dim": g.customers,
        "product_dim": g.products,
        "location_dim": g.locations,
        "date_dim": g.calendar,
    }
    tables.update(build_marts(g))
    return tables


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All enabled rules graded over a warehouse built from landing; the report is stored."""
    store = _store(spark, "quality_report")
    tables = warehouse_tables(spark, _landing(spark, data_dir), store)
    report = qa.quality_report(tables, read_input(spark, data_dir, "check_rules"))
    return store.write("quality_report", report.drop("layer"))


# --- incremental building blocks -------------------------------------------


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    return newest_stamp(_landing(spark, data_dir))


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return after_mark(_landing(spark, data_dir), dt.datetime(2024, 12, 1))


def load_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return stamp(_landing(spark, data_dir), SECOND_RUN)


# --- silver and gold ---------------------------------------------------------


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over all of landing, written and read back."""
    silver = silver_from_landing(_landing(spark, data_dir), FIRST_RUN)
    return _store(spark, "silver").write("transaction", silver)


def _stored_gold(spark, data_dir, name):
    store = _store(spark, name)
    silver = store.write("transaction", silver_from_landing(_landing(spark, data_dir), FIRST_RUN))
    return store, build_gold(spark, silver, FIRST_RUN)


def transaction_fct(spark: SparkSession, data_dir: str) -> DataFrame:
    store, g = _stored_gold(spark, data_dir, "transaction_fct")
    return store.write("transaction_fct", g.fact)


def customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    store, g = _stored_gold(spark, data_dir, "customer_dim")
    return store.write("customer_dim", g.customers)


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    store, g = _stored_gold(spark, data_dir, "product_dim")
    return store.write("product_dim", g.products)


def location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    store, g = _stored_gold(spark, data_dir, "location_dim")
    return store.write("location_dim", g.locations)


# --- runs over time ----------------------------------------------------------


def _two_silver_runs(spark, data_dir, store):
    """Silver after run 1 (landing) and run 2 (landing after the feed), stored."""
    landing = _landing(spark, data_dir)
    silver1 = store.write("transaction", silver_from_landing(landing, FIRST_RUN))
    landing2, _ = landing_after_feed(landing, _feed(spark, data_dir))
    landing2 = store.write("landing_txn", landing2)
    mark = read_mark(silver1)
    delta = stored(silver_from_landing(after_mark(landing2, mark), SECOND_RUN), "silver-delta")
    silver2 = store.write("transaction", merge_by_key(silver1, delta, ["transaction_id"]))
    return silver1, silver2


def build_silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built in full, then merged with landing rows newer than its mark."""
    _, silver2 = _two_silver_runs(spark, data_dir, _store(spark, "silver_incremental"))
    return silver2


def build_gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact and dimensions built in run 1, then merged with newer silver rows in run 2."""
    store = _store(spark, "gold_incremental")
    silver1, silver2 = _two_silver_runs(spark, data_dir, store)
    g1 = build_gold(spark, silver1, FIRST_RUN)
    first = {
        "transaction_fct": (g1.fact, "transaction_id"),
        "customer_dim": (g1.customers, "id"),
        "product_dim": (g1.products, "id"),
        "location_dim": (g1.locations, "id"),
    }
    built = {name: store.write(name, df) for name, (df, _) in first.items()}
    for name, (_, key) in first.items():
        newer = after_mark(silver2, read_mark(built[name]))
        g2 = build_gold(spark, newer, SECOND_RUN)
        delta = {"transaction_fct": g2.fact, "customer_dim": g2.customers,
                 "product_dim": g2.products, "location_dim": g2.locations}[name]
        built[name] = store.write(name, merge_by_key(built[name], stored(delta, "gold-delta"), [key]))
    return built["transaction_fct"]


def full_refresh_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rebuilt whole from landing after the feed, replacing any earlier silver."""
    store = _store(spark, "silver_full_refresh")
    landing2, _ = landing_after_feed(_landing(spark, data_dir), _feed(spark, data_dir))
    store.write("transaction", silver_from_landing(_landing(spark, data_dir), FIRST_RUN))
    return store.write("transaction", silver_from_landing(landing2, SECOND_RUN))


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three marts over the warehouse after the feed, each stored under its name."""
    store = _store(spark, "marts")
    landing2, _ = landing_after_feed(_landing(spark, data_dir), _feed(spark, data_dir))
    silver = store.write("transaction", silver_from_landing(landing2, SECOND_RUN))
    g = build_gold(spark, silver, SECOND_RUN)
    built = {}
    for name, df in build_marts(g).items():
        built[name] = spark.table(materialize(store, df, "marts", name))
    null_int = F.lit(None).cast("int")
    null_str = F.lit(None).cast("string")
    monthly = built["agg_sales_monthly"].select(
        F.lit("monthly").alias("mart"), "year", "month", "quarter",
        null_str.alias("customer_id"), null_str.alias("country"), F.col("monthly_revenue").alias("revenue"))
    customer = built["agg_sales_customer"].select(
        F.lit("customer").alias("mart"), null_int.alias("year"), null_int.alias("month"), null_int.alias("quarter"),
        "customer_id", null_str.alias("country"), "revenue")
    country = built["agg_sales_country"].select(
        F.lit("country").alias("mart"), null_int.alias("year"), null_int.alias("month"), null_int.alias("quarter"),
        null_str.alias("customer_id"), "country", F.col("monthly_revenue").alias("revenue"))
    return monthly.unionByName(customer).unionByName(country)


def quarantine_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of run 1 merged with that of landing after the feed, by raw id."""
    store = _store(spark, "quarantine")
    landing = _landing(spark, data_dir)
    first = store.write("missing_quantity", wh.missing_quantity(landing))
    landing2, _ = landing_after_feed(landing, _feed(spark, data_dir))
    second = wh.missing_quantity(store.write("landing_txn", landing2))
    return store.write("missing_quantity", merge_by_key(first, second, ["transaction_id"]))


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table stored twice as gold.transaction_fct, read back from the catalog."""
    store = _store(spark, "materialize_table")
    fact = wh.transaction_fct(silver_from_landing(_landing(spark, data_dir), FIRST_RUN), FIRST_RUN)
    materialize(store, fact, "gold", "transaction_fct")
    name = materialize(store, fact, "gold", "transaction_fct")
    return spark.table(name)


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country mart published as a view over stored fact and location tables."""
    store = _store(spark, "materialize_view")
    silver = silver_from_landing(_landing(spark, data_dir), FIRST_RUN)
    g = build_gold(spark, silver, FIRST_RUN)
    fact = materialize(store, g.fact, "gold", "transaction_fct")
    locations = materialize(store, g.locations, "gold", "location_dim")
    view = publish_view(spark, "marts", "agg_sales_country", marts.country_revenue_sql(fact, locations))
    return spark.table(view)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full refresh of a new warehouse from landing, the feed and the rules."""
    store = _store(spark, "refresh")
    return run_refresh(
        spark, store, _landing(spark, data_dir), _feed(spark, data_dir),
        read_input(spark, data_dir, "check_rules"), SECOND_RUN,
    )


class Interrupted(Exception):
    """Raised to stop a job at a chosen point, as a crash would."""


def stop_at(point: str):
    """An interrupt hook raising ``Interrupted`` when ``point`` is reached."""
    def hook(p: str) -> None:
        if p == point:
            raise Interrupted(p)
    return hook


def resume_interrupted_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """A refresh stopped inside the silver write, then started again to completion."""
    store = _store(spark, "refresh_resume")
    args = (spark, store, _landing(spark, data_dir), _feed(spark, data_dir),
            read_input(spark, data_dir, "check_rules"), SECOND_RUN)
    try:
        run_refresh(*args, interrupt=stop_at("commit:transaction"))
    except Interrupted:
        pass
    return run_refresh(*args)


#: A load commits this often, however many files there are.
COMMITS = 4


def resume_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A landing load in groups of files, stopped while publishing a middle group, then resumed."""
    store = _store(spark, "landing_resume")
    landing, feed = _landing(spark, data_dir), _feed(spark, data_dir)
    files = [r["source_file"] for r in feed.groupBy("source_file").agg(F.max("received_at").alias("t"))
             .orderBy("t", "source_file").collect()]
    size = max(1, -(-len(files) // COMMITS))
    middle = (len(files) // 2 // size) * size
    hook = _stop_when_publishing(files[middle]) if files else None
    try:
        load_files_resumable(spark, store, landing, feed, size, interrupt=hook)
    except Interrupted:
        pass
    return load_files_resumable(spark, store, landing, feed, size)


def _stop_when_publishing(first_file: str):
    """Stop when the group starting with ``first_file`` is about to be published."""
    state = {"armed": False}

    def hook(point: str) -> None:
        if point == f"group:{first_file}":
            state["armed"] = True
        if state["armed"] and point == "commit:landing_txn":
            raise Interrupted(point)
    return hook


# --- delivered files ---------------------------------------------------------

CHUNK_SIZE = 10_000


def csv_chunk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed written as headed CSV chunks, then read back by header name."""
    out = f"{new_run_dir(spark, 'csv_export')}/files"
    feed = _feed(spark, data_dir).select(*CSV_COLUMNS)
    write_csv_chunks(feed, out, CHUNK_SIZE)
    records, _ = read_delivered_csv(spark, out)
    return records.select(
        F.col("file_name").alias("file"),
        *[F.col(c).cast("double").alias(c) if c in NUMERIC_RAW_COLUMNS else F.col(c) for c in CSV_COLUMNS],
    )
