"""Keeping landing, the quarantine and monthly revenue current from a file stream.

The feed arrives as Parquet files (one folder per delivered file).  A
Structured Streaming query reads them with an explicit schema and hands
each micro-batch to ``foreachBatch``.  A micro-batch appends its row
versions to a ``KeyedVersionLog`` (cost of the batch only; every few batches
the log is folded into a new base).  The current table is the latest
version per key by the file's arrival time and name, so replaying a batch
after a restart changes nothing and files land where their arrival time
puts them, whatever order they are read in.  Spark checkpoints the stream's
progress in the shared store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from ledgerloom.functions.cleaning import blank_to_null
from ledgerloom.functions.dates import parse_mixed_date
from ledgerloom.operators import calendar as cal
from ledgerloom.operators import marts
from ledgerloom.operators import warehouse as wh
from ledgerloom.operators.conform import split_rejects
from ledgerloom.operators.dedup import DELIVERY_ORDER, feed_missing_to_null, keep_latest
from ledgerloom.operators.key_filters import marked
from ledgerloom.operators.landing import feed_versions, version_order, versioned_landing, without_version
from ledgerloom.plans.build import FIRST_RUN
from ledgerloom.schemas import CSV_COLUMNS, FEED_SCHEMA, LANDING_COLUMNS
from ledgerloom.sources.tables import TableStore
from ledgerloom.sources.version_log import KeyedVersionLog

# Tasks in which Spark lists the folders of files; by default each folder is a task.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Appended batches folded into a new base after this many micro-batches.
COMPACT_EVERY = 8


class StopStream(Exception):
    """Raised inside a micro-batch to stop the stream, as a crash would."""


def run_file_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    apply_batch: Callable[[DataFrame, int], None],
    files_per_batch: int | None = None,
    stop_at_batch: int | None = None,
) -> bool:
    """Process every file available under ``source``, then return.

    Returns False when the stream was stopped at ``stop_at_batch`` (before
    that batch was applied), True when all files were processed.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if stop_at_batch is not None and batch_id >= stop_at_batch:
            raise StopStream(f"stopped at batch {batch_id}")
        apply_batch(batch, batch_id)

    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    before = spark.conf.get(LISTING_TASKS)
    # The stream keeps the settings with which it starts.
    spark.conf.set(LISTING_TASKS, 2 * spark.sparkContext.defaultParallelism)
    try:
        query = (
            reader.parquet(source).writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(LISTING_TASKS, before)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if stop_at_batch is None:
            raise
        return False
    return True


def _maybe_compact(log: KeyedVersionLog, batch_id: int, every: int = COMPACT_EVERY) -> None:
    if (batch_id + 1) % every == 0:
        log.compact()


def landing_updater(store: TableStore, initial: DataFrame):
    """(foreachBatch function applying feed files to landing, reader of the current landing)."""
    log = KeyedVersionLog(store, "landing", ["transaction_id"], version_order())

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not log.has_base():
            log.start(versioned_landing(initial))
        batch.persist()  # the many small files are opened once
        try:
            accepted, rejected = split_rejects(feed_missing_to_null(batch))
            store.write(f"landing_rejects/batch-{batch_id}", rejected)
            log.append(batch_id, feed_versions(keep_latest(accepted, ["transaction_id"], DELIVERY_ORDER)))
        finally:
            batch.unpersist()
        _maybe_compact(log, batch_id)

    return apply, lambda: without_version(log.current())


def latest_without_quantity(accepted: DataFrame) -> DataFrame:
    """Of each id's latest row in each file, those that lack a quantity.

    Only ids of which some row lacks it are compared; the other rows do not move.
    """
    key = ["transaction_id", "source_file"]
    told = marked(accepted, F.xxhash64(*key), accepted.where("quantity is null"), F.xxhash64(*key))
    per_file = keep_latest(told.where("_maybe").drop("_maybe"), key, ["received_at"] + CSV_COLUMNS)
    return per_file.where("quantity is null")


def quarantine_updater(store: TableStore, initial_landing: DataFrame):
    """(foreachBatch function keeping the latest quantity-less version of each raw id, reader)."""
    log = KeyedVersionLog(store, "quarantine", ["transaction_id"], version_order())

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not log.has_base():
            log.start(versioned_landing(wh.missing_quantity(initial_landing.select(*LANDING_COLUMNS))))
        accepted, _ = split_rejects(feed_missing_to_null(batch))
        log.append(batch_id, feed_versions(latest_without_quantity(accepted)))
        _maybe_compact(log, batch_id)

    return apply, lambda: without_version(log.current())


def sale_month(transaction_date) -> "F.Column":
    """First day of the month of a raw transaction date, NULL when it does not parse."""
    return F.trunc(parse_mixed_date(blank_to_null(transaction_date)), "month")


def _monthly_mart(spark: SparkSession, sales: DataFrame) -> DataFrame:
    landing_like = sales.withColumn("load_timestamp", F.col("received_at")).select(*LANDING_COLUMNS)
    silver = wh.silver_transactions(landing_like, FIRST_RUN)
    return marts.agg_sales_monthly(wh.transaction_fct(silver, FIRST_RUN), cal.date_dim(spark))


def monthly_revenue_updater(spark: SparkSession, store: TableStore):
    """(foreachBatch function keeping per-sale state and the monthly mart current, reader).

    The state holds every delivered version of every raw id, each with its
    sale month; the latest version per id is the sale.  A batch can change
    revenue only in the months of its new versions and of the versions they
    replace, so only those months are recomputed (from the latest versions of
    the ids that have a version in them) and every other month's row is
    kept; when a batch touches half of the months or more, the mart is
    recomputed in one pass instead, and replaced versions are not looked up
    when its new versions alone reach that.  Corrections and late files therefore
    update every month they touch, however old.
    """
    log = KeyedVersionLog(store, "sales", ["transaction_id"], DELIVERY_ORDER)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = feed_missing_to_null(batch).where(F.col("transaction_id").isNotNull())
        new = keep_latest(rows, ["transaction_id"], DELIVERY_ORDER).withColumn("sale_month", sale_month(F.col("transaction_date")))
        path = store.write_version(f"sales_batches/batch-{batch_id}", new)
        new = store.open(path)
        mart = store.read("agg_sales_monthly")
        kept_months = mart.count() if mart is not None else 0
        if not log.parts() or 2 * new.agg(F.count_distinct("sale_month")).first()[0] >= kept_months:
            log.adopt(batch_id, path)
            _maybe_compact(log, batch_id)
            store.write("agg_sales_monthly", _monthly_mart(spark, log.current().drop("sale_month")))
            return
        # The months are recorded before the batch is appended: after the
        # append, a replay could no longer see the versions it replaced.
        pending_name = f"sales_touched_months/batch-{batch_id}"
        pending = store.read(pending_name)
        if pending is None:
            replaced = log.current(only_keys=new)
            touched = (
                new.select("sale_month").unionByName(replaced.select("sale_month"))
                .where(F.col("sale_month").isNotNull()).distinct()
            )
            pending = store.write(pending_name, touched)
        months = [r["sale_month"] for r in pending.collect()]
        log.adopt(batch_id, path)
        _maybe_compact(log, batch_id)
        if not months:
            return
        if 2 * len(months) >= kept_months:
            # Most months change: one pass over the state is cheaper.
            store.write("agg_sales_monthly", _monthly_mart(spark, log.current().drop("sale_month")))
            return
        in_months = [p.where(F.col("sale_month").isin(months)).select("transaction_id") for p in log.parts()]
        ids = in_months[0]
        for p in in_months[1:]:
            ids = ids.unionByName(p)
        latest = log.current(only_keys=ids).where(F.col("sale_month").isin(months))
        fresh = _monthly_mart(spark, latest.drop("sale_month"))
        first_days = [F.make_date(F.lit(m.year), F.lit(m.month), F.lit(1)) for m in months]
        month_of_row = F.make_date(F.col("year"), F.col("month"), F.lit(1))
        kept = mart.where(~month_of_row.isin(*first_days))
        store.write("agg_sales_monthly", kept.unionByName(fresh))

    return apply, lambda: store.read("agg_sales_monthly")
