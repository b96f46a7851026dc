"""The warehouse refresh: landing, bronze, silver, gold and marts, gated by checks.

Every step writes its tables through a ``TableStore`` (each table version is
published atomically) and then records the step in the run's step log.  A
refresh started again with the same store and run id skips the steps already
recorded and resumes from the first incomplete one.  Steps are idempotent:
applying the feed or merging the quarantine a second time changes nothing,
so a crash between a write and its log entry is harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerloom.operators import quality as qa
from ledgerloom.operators import warehouse as wh
from ledgerloom.operators.incremental import incremental_merge
from ledgerloom.operators.dedup import latest_feed_version
from ledgerloom.operators.landing import (
    apply_feed_files,
    feed_versions,
    version_order,
    versioned_landing,
    without_version,
)
from ledgerloom.plans.build import Gold, build_gold, build_marts, feed_batches
from ledgerloom.schemas import LANDING_COLUMNS
from ledgerloom.sources.tables import TableStore
from ledgerloom.sources.version_log import KeyedVersionLog

LAYERS = ("bronze", "silver", "gold", "marts")
REPORT_COLUMNS = ["rule_id", "layer", "model", "column_name", "test", "failures", "status"]


class StepLog:
    """Completed steps of a run, kept as small committed JSON files."""

    def __init__(self, store: TableStore, run_id: str):
        self.spark = store.spark
        self.path = f"{store.root}/_steps"
        self.run_id = run_id

    def done(self) -> set[str]:
        try:
            log = self.spark.read.schema("run_id string, step string").json(self.path)
            rows = log.where(F.col("run_id") == self.run_id).select("step").collect()
        except AnalysisException:
            return set()
        return {r["step"] for r in rows}

    def record(self, step: str) -> None:
        entry = self.spark.createDataFrame([(self.run_id, step)], "run_id string, step string")
        entry.coalesce(1).write.mode("append").json(self.path)


def _report_rows(spark: SparkSession, rules: DataFrame, layer: str, tables: dict, built: bool) -> DataFrame:
    """Graded rules of one layer, or the layer's rules marked 'skipped'."""
    if built:
        return qa.quality_report(tables, rules, [layer]).select(*REPORT_COLUMNS)
    active = rules.where(F.col("enabled") & (F.col("layer") == layer))
    return active.select(
        "rule_id", "layer", "model", "column_name", "test",
        F.lit(None).cast("long").alias("failures"), F.lit("skipped").alias("status"),
    )


def refresh_warehouse(
    spark: SparkSession,
    store: TableStore,
    landing: DataFrame,
    feed: DataFrame,
    rules: DataFrame,
    run_ts,
    run_id: str | None = None,
    interrupt: Callable[[str], None] | None = None,
) -> DataFrame:
    """Load the feed into landing, then build and check each layer in order.

    ``landing`` is used only when the store holds no landing table yet.  Files that an
    earlier refresh applied are not applied again.
    Layers below a layer with an error-level rule are not built and their
    rules are reported as 'skipped' with NULL failures.  ``interrupt(point)``
    is called before each step and before each table is published.  Steps are
    logged under ``run_id``, by default made from ``run_ts``: the same call again
    resumes an interrupted run, a later ``run_ts`` starts a new one.
    """
    log = StepLog(store, run_id or f"refresh-{run_ts}")
    done = log.done()

    def hook(point: str) -> None:
        if interrupt is not None:
            interrupt(point)

    def write(name: str, df: DataFrame) -> DataFrame:
        return store.write(name, df, before_commit=lambda n: hook(f"commit:{n}"))

    def step(name: str, action: Callable[[], None]) -> None:
        if name in done:
            return
        hook(f"step:{name}")
        action()
        log.record(name)

    def load_landing():
        current = store.read("landing_txn")
        base = landing.select(*LANDING_COLUMNS) if current is None else current
        accepted, rejected = feed_batches(feed)
        names = feed.select("source_file").distinct()
        applied = store.read("applied_files")
        if applied is not None:
            # An id of a new file takes its latest version, also where an applied file holds it.
            ids = accepted.join(applied, "source_file", "left_anti").select("transaction_id").distinct()
            accepted = accepted.join(ids, "transaction_id", "left_semi")
            earlier = store.read("landing_rejects").join(applied, "source_file", "left_semi")
            rejected = earlier.unionByName(rejected.join(applied, "source_file", "left_anti")).select(rejected.columns)
            names = applied.union(names).distinct()
        write("landing_rejects", rejected)
        write("landing_txn", apply_feed_files(base, accepted))
        write("applied_files", names)

    def quarantine():
        new_rows = wh.missing_quantity(wh.bronze_transactions(store.read("landing_txn")))
        write("missing_quantity", incremental_merge(store.read("missing_quantity"), new_rows, ["transaction_id"]))

    def stored_tables() -> dict[str, DataFrame]:
        names = ["transaction", "transaction_fct", "customer_dim", "product_dim", "location_dim",
                 "date_dim", "agg_sales_monthly", "agg_sales_customer", "agg_sales_country"]
        tables = {"customer_transactions": store.read("landing_txn")}
        for n in names:
            df = store.read(n)
            if df is not None:
                tables[n] = df
        return tables

    def check(layer: str):
        def action():
            write(f"report_{layer}", _report_rows(spark, rules, layer, stored_tables(), True))
        return action

    def build_silver():
        write("transaction", wh.silver_transactions(wh.bronze_transactions(store.read("landing_txn")), run_ts))

    def build_gold_layer():
        g = build_gold(spark, store.read("transaction"), run_ts)
        write("transaction_fct", g.fact)
        write("customer_dim", g.customers)
        write("product_dim", g.products)
        write("location_dim", g.locations)
        write("date_dim", g.calendar)

    def build_mart_layer():
        t = stored_tables()
        g = Gold(t["transaction_fct"], t["customer_dim"], t["product_dim"], t["location_dim"], t["date_dim"])
        for name, df in build_marts(g).items():
            write(name, df)

    builders = {"silver": build_silver, "gold": build_gold_layer, "marts": build_mart_layer}

    step("landing", load_landing)
    step("quarantine", quarantine)
    failed = False
    for layer in LAYERS:
        if failed:
            break
        if layer in builders:
            step(f"build_{layer}", builders[layer])
        step(f"check_{layer}", check(layer))
        errors = store.read(f"report_{layer}").where(F.col("status") == "error").limit(1).count()
        failed = errors > 0

    def final_report():
        parts = []
        for layer in LAYERS:
            rep = store.read(f"report_{layer}") if f"check_{layer}" in log.done() else None
            parts.append(rep if rep is not None else _report_rows(spark, rules, layer, {}, False))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        write("quality_report", out.select(*REPORT_COLUMNS))

    step("report", final_report)
    return store.read("quality_report")


def load_files_resumable(
    spark: SparkSession,
    store: TableStore,
    landing: DataFrame,
    feed: DataFrame,
    files_per_commit: int | None = None,
    interrupt: Callable[[str], None] | None = None,
) -> DataFrame:
    """Apply feed files to landing in arrival order, resumable after a stop.

    Files are ordered by ``received_at`` then name and applied in groups of
    ``files_per_commit`` (all at once by default).  Each group appends its
    row versions to the landing version log (an atomic write of the group's
    rows only) and then records its files as applied; a restart skips
    recorded files and groups the others anew; so does a later load with more
    files, wherever their names or arrival times fall.  A group
    interrupted before its record is applied again in full, which changes
    nothing because the latest version per id wins.  The final landing
    table is written once at the end.  The file list (names and times only)
    is collected to plan the groups.
    """
    log = KeyedVersionLog(store, "landing", ["transaction_id"], version_order())
    if not log.has_base():
        log.start(versioned_landing(landing.select(*LANDING_COLUMNS)))
    applied_path = f"{store.root}/_applied_files"
    try:
        applied = {r["source_file"] for r in spark.read.schema("source_file string").json(applied_path).collect()}
    except AnalysisException:
        applied = set()
    files = [
        r["source_file"]
        for r in feed.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
        .orderBy("received_at", "source_file").collect()
    ]
    files = [f for f in files if f not in applied]
    size = files_per_commit or max(len(files), 1)
    first = log.next_batch()
    for number, start in enumerate(range(0, len(files), size), first):
        group = files[start:start + size]
        if interrupt is not None:
            interrupt(f"group:{group[0]}")
        accepted, rejected = feed_batches(feed.where(F.col("source_file").isin(group)))
        store.write(f"landing_rejects/group-{number}", rejected)
        log.append(
            number,
            feed_versions(latest_feed_version(accepted)),
            before_commit=(lambda n: interrupt("commit:landing_txn")) if interrupt else None,
        )
        spark.createDataFrame([(f,) for f in group], "source_file string").coalesce(1).write.mode(
            "append"
        ).json(applied_path)
    return store.write("landing_txn", without_version(log.current()))
