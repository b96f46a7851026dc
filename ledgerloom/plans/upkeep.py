"""A warehouse kept current in place: merges rewrite only what new files touch.

Landing, the quarantine and the dimensions are divided into buckets by key, silver and
the fact by sale month.  Applied files are recorded; silver and gold read what is
stamped after their own newest stamp.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import calendar as cal
from ledgerloom.operators import marts
from ledgerloom.operators import quality as qa
from ledgerloom.operators import warehouse as wh
from ledgerloom.operators.dedup import DELIVERY_ORDER, keep_latest_of_few, latest_feed_version
from ledgerloom.operators.incremental import incremental_filter, incremental_merge, read_mark
from ledgerloom.plans.build import FIRST_RUN, SECOND_RUN, build_gold, feed_batches, landing_after_feed, read_input, silver_from_landing
from ledgerloom.schemas import LANDING_COLUMNS
from ledgerloom.session import new_run_dir
from ledgerloom.sources.partitioned import PartitionedTable, by_bucket, by_month
from ledgerloom.sources.scratch import PACKED, Scratch
from ledgerloom.sources.tables import TableStore, materialize_table, materialize_view, namespace_name, register_table
from ledgerloom.sources.versions import TableVersions

BUCKETS = 16
#: Runs of ``incremental_refresh``.
REFRESHES = (dt.datetime(2025, 4, 1), dt.datetime(2025, 7, 1))
KEPT_VERSIONS = 3
LAYERS = {
    "customer_transactions": "bronze",
    "missing_quantity": "bronze",
    "transaction": "silver",
    "transaction_fct": "gold",
    "customer_dim": "gold",
    "product_dim": "gold",
    "location_dim": "gold",
    "date_dim": "gold",
    "agg_sales_monthly": "data_marts",
    "agg_sales_customer": "data_marts",
    "agg_sales_country": "data_marts",
}


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "landing_txn").select(*LANDING_COLUMNS)


def feed_delta(accepted: DataFrame) -> DataFrame:
    """The latest version of every accepted sale, shaped and stamped like landing."""
    return latest_feed_version(accepted).withColumn("load_timestamp", F.col("received_at")).select(*LANDING_COLUMNS)


def landing_table(spark: SparkSession, path: str, landing: DataFrame, buckets: int = BUCKETS) -> PartitionedTable:
    """A landing table in buckets by raw id, holding the rows of ``landing``."""
    table = PartitionedTable(spark, path, by_bucket("transaction_id", buckets), landing.schema, ["transaction_id"])
    table.create(landing)
    return table


def landing_bucketed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feed merged into a landing table in buckets; rejects are stored with file and reason."""
    root = new_run_dir(spark, "landing-buckets")
    table = landing_table(spark, f"{root}/landing", _landing(spark, data_dir))
    accepted, rejected = feed_batches(read_input(spark, data_dir, "txn_feed"))
    rejected.write.parquet(f"{root}/rejects", compression=PACKED)
    table.merge(feed_delta(accepted))
    return table.read()


def silver_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver and the fact by sale month, built from landing and merged with what the feed changed."""
    root, landing = new_run_dir(spark, "silver-months"), _landing(spark, data_dir)
    first = silver_from_landing(landing, FIRST_RUN)
    silver = PartitionedTable(spark, f"{root}/transaction", by_month("transaction_date"), first.schema, ["transaction_id"])
    silver.create(first)
    facts = wh.transaction_fct(silver.read(), FIRST_RUN)
    fact = PartitionedTable(spark, f"{root}/transaction_fct", by_month("transaction_date"), facts.schema, ["transaction_id"])
    fact.create(facts)
    loaded = landing_after_feed(landing, read_input(spark, data_dir, "txn_feed"))[0]
    silver.merge(silver_from_landing(incremental_filter(loaded, read_mark(silver.read())), SECOND_RUN))
    fact.merge_stored(wh.transaction_fct(incremental_filter(silver.read(), read_mark(fact.read())), SECOND_RUN))
    return silver.read()


class IncrementalWarehouse:
    """All layers of a warehouse under one folder; every refresh loads new files and merges newer rows."""

    def __init__(self, spark: SparkSession, root: str, landing: DataFrame):
        self.spark, self.root = spark, root
        self.tables = {"customer_transactions": landing_table(spark, f"{root}/customer_transactions", landing)}
        self.store = TableStore(spark, f"{root}/reports")
        cal.date_dim(spark).write.parquet(f"{root}/date_dim")

    def applied_files(self) -> DataFrame:
        """Names of the delivered files that are in landing."""
        try:
            return self.spark.read.schema("source_file string").parquet(f"{self.root}/applied_files")
        except AnalysisException:
            # Known to be empty, so that no row of a feed moves to be compared with it.
            return self.spark.range(0).select(F.lit(None).cast("string").alias("source_file"))

    def _merge(self, model: str, delta: DataFrame, part: Column, key: str) -> dict:
        """Merge a model's newer rows and count the keys that are new and those written again."""
        if model not in self.tables:
            self.tables[model] = PartitionedTable(self.spark, f"{self.root}/{model}", part, delta.schema, [key])
            self.tables[model].create(delta)
            return {"model": model, "inserted": self.tables[model].read().count(), "updated": 0}
        table = self.tables[model]
        with Scratch(self.spark) as scratch:
            delta = scratch.stored(delta, "newer-rows")
            rows, before = delta.count(), table.read().count()
            table.merge_stored(delta)
            # A merge removes just the rows that it writes again, so counting tells how many they were.
            updated = before + rows - table.read().count()
        return {"model": model, "inserted": rows - updated, "updated": updated}

    def refresh(self, feed: DataFrame, run_ts: dt.datetime, rules: DataFrame) -> list[dict]:
        """Apply the files of ``feed`` that landing lacks, then bring every layer up to date.

        ``run_ts`` must be later than that of the refresh before.  Returns per model how many keys
        were inserted and updated.  A refresh that stopped is repeated from its start: files
        count as applied once landing holds them, and merges may be repeated.
        """
        changed = []
        new = feed.join(self.applied_files(), "source_file", "left_anti")
        accepted, rejected = feed_batches(new)
        rejected.write.mode("append").parquet(f"{self.root}/landing_rejects", compression=PACKED)
        changed.append(self._merge("customer_transactions", feed_delta(accepted), by_bucket("transaction_id", BUCKETS), "transaction_id"))
        with Scratch(self.spark) as scratch:
            names = scratch.stored(new.select("source_file").distinct(), "new-files")
            names.write.mode("append").parquet(f"{self.root}/applied_files")
        landing = self.tables["customer_transactions"].read()
        changed.append(self._merge("missing_quantity", wh.missing_quantity(landing), by_bucket("transaction_id", BUCKETS), "transaction_id"))
        newer = self._newer(landing, "transaction")
        changed.append(self._merge("transaction", silver_from_landing(newer, run_ts), by_month("transaction_date"), "transaction_id"))
        silver = self.tables["transaction"].read()
        gold: dict[str, tuple[Callable, Column, str]] = {
            "transaction_fct": (wh.transaction_fct, by_month("transaction_date"), "transaction_id"),
            "customer_dim": (wh.customer_dim, by_bucket("id", BUCKETS), "id"),
            "product_dim": (wh.product_dim, by_bucket("id", BUCKETS), "id"),
            "location_dim": (wh.location_dim, by_bucket("id", BUCKETS), "id"),
        }
        for model, (build, part, key) in gold.items():
            changed.append(self._merge(model, build(self._newer(silver, model), run_ts), part, key))
        self._publish_marts()
        with Scratch(self.spark) as scratch:
            # Each mart is computed once, however many rules check it.
            models = {name: scratch.stored(df, name) if name.startswith("agg_") else df for name, df in self.read_all().items()}
            self.store.write("quality_report", qa.quality_report(models, rules))
        return changed

    def _newer(self, source: DataFrame, model: str) -> DataFrame:
        """Rows of ``source`` stamped after the newest row of a model."""
        return incremental_filter(source, read_mark(self.tables[model].read()) if model in self.tables else None)

    def _publish_marts(self) -> None:
        fact, customers, locations, dates = (f"parquet.`{self.root}/{x}`" for x in ("transaction_fct", "customer_dim", "location_dim", "date_dim"))
        materialize_view(self.spark, "data_marts", "agg_sales_monthly", marts.monthly_revenue_sql(fact, dates))
        materialize_view(self.spark, "data_marts", "agg_sales_customer", marts.customer_revenue_sql(fact, customers))
        materialize_view(self.spark, "data_marts", "agg_sales_country", marts.country_revenue_sql(fact, locations))

    def read_all(self) -> dict[str, DataFrame]:
        """Every model by name, marts through their views."""
        models = {name: table.read() for name, table in self.tables.items()} | {"date_dim": self.spark.read.parquet(f"{self.root}/date_dim")}
        return models | {name: self.spark.table(f"{layer}.{name}") for name, layer in LAYERS.items() if layer == "data_marts"}


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two refreshes of one warehouse, the second with later files; what the second changed per model."""
    feed, rules = (read_input(spark, data_dir, name) for name in ("txn_feed", "check_rules"))
    warehouse = IncrementalWarehouse(spark, new_run_dir(spark, "warehouse"), _landing(spark, data_dir))
    first, second = REFRESHES
    warehouse.refresh(feed.where(F.col("received_at") <= F.lit(first).cast("timestamp_ntz")), first, rules)
    changed = warehouse.refresh(feed, second, rules)
    rows = [(x["model"], warehouse.tables[x["model"]].read().count(), x["inserted"], x["updated"]) for x in changed]
    return spark.createDataFrame(rows, "model string, keys bigint, inserted bigint, updated bigint")


def expire_landing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landing version per month of arrival, of which the newest few stay; what each of those holds."""
    feed = read_input(spark, data_dir, "txn_feed")
    versions = TableVersions(spark, new_run_dir(spark, "landing-versions"))
    current = versions.write(_landing(spark, data_dir))
    month = F.trunc(F.col("received_at").cast("date"), "month")
    with Scratch(spark) as scratch:
        delta = scratch.stored(latest_by_month(feed_batches(feed)[0].withColumn("month", month)), "monthly-versions")
        for row in feed.select(month.alias("month")).distinct().orderBy("month").collect():
            current = versions.write(incremental_merge(current, delta.where(F.col("month") == row["month"]).select(*LANDING_COLUMNS), ["transaction_id"]))
    versions.expire(KEPT_VERSIONS)
    found = None
    for number in versions.versions():
        held = versions.read(number).agg(F.count("*").alias("rows"), F.count_if(F.col("quantity").isNull()).alias("missing_quantity"), F.max("load_timestamp").alias("newest_stamp"))
        held = held.select(F.lit(number).alias("version"), "*")
        found = held if found is None else found.unionByName(held)
    return found


def latest_by_month(accepted: DataFrame) -> DataFrame:
    """The latest version of every sale among the files of each ``month``, shaped like landing."""
    latest = keep_latest_of_few(accepted, ["transaction_id", "month"], DELIVERY_ORDER)
    return latest.withColumn("load_timestamp", F.col("received_at")).select(*LANDING_COLUMNS, "month")


def deploy(spark: SparkSession, store: TableStore, landing_name: str, run_ts: dt.datetime, prefix: str | None = None) -> dict[str, str]:
    """Build every model over a landing table of the catalog, under its layer's namespace; the names by model.

    Bronze and the marts are views; the rest are tables.  ``prefix`` keeps an environment's names apart.
    """

    def space(model: str) -> str:
        return namespace_name(LAYERS[model], prefix)

    names = {"customer_transactions": materialize_view(spark, space("customer_transactions"), "customer_transactions", f"SELECT {', '.join(LANDING_COLUMNS)} FROM {landing_name}")}

    def table(model: str, df: DataFrame) -> DataFrame:
        names[model] = materialize_table(store, df, LAYERS[model], model, prefix)
        return spark.table(names[model])

    bronze = spark.table(names["customer_transactions"])
    table("missing_quantity", wh.missing_quantity(bronze))
    gold = build_gold(spark, table("transaction", silver_from_landing(bronze, run_ts)), run_ts)
    for model, df in (("transaction_fct", gold.fact), ("customer_dim", gold.customers), ("product_dim", gold.products), ("location_dim", gold.locations), ("date_dim", gold.calendar)):
        table(model, df)
    fact = names["transaction_fct"]
    for model, sql in (
        ("agg_sales_monthly", marts.monthly_revenue_sql(fact, names["date_dim"])),
        ("agg_sales_customer", marts.customer_revenue_sql(fact, names["customer_dim"])),
        ("agg_sales_country", marts.country_revenue_sql(fact, names["location_dim"])),
    ):
        names[model] = materialize_view(spark, space(model), model, sql)
    return names


def deploy_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production built before the feed was loaded and an analyst's environment after it; what readers find in each."""
    store, landing = TableStore(spark, new_run_dir(spark, "environments")), _landing(spark, data_dir)
    store.write("landing", landing)
    shared = register_table(spark, "landing", "landing_txn", store.current_path("landing"))
    built = {("pro", None): deploy(spark, store, shared, FIRST_RUN)}
    store.write("landing", landing_after_feed(landing, read_input(spark, data_dir, "txn_feed"))[0])
    register_table(spark, "landing", "landing_txn", store.current_path("landing"))
    built["dev", "analyst"] = deploy(spark, store, shared, SECOND_RUN, "analyst")
    found = None
    for (target, _), names in built.items():
        for model, name in names.items():
            df = spark.table(name)
            revenue = next((F.sum(c) for c in ("monthly_revenue", "revenue") if c in df.columns), F.lit(None)).cast("decimal(38,2)")
            kind = "view" if spark.catalog.getTable(name).tableType == "VIEW" else "table"
            told = [F.lit(x).alias(c) for c, x in (("target", target), ("namespace", name.split(".")[0]), ("model", model), ("kind", kind))]
            row = df.agg(F.count("*").alias("rows"), revenue.alias("revenue")).select(*told, "rows", "revenue")
            found = row if found is None else found.unionByName(row)
    return found
