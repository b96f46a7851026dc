"""How monthly revenue was restated as late files and corrections arrived.

Every raw sale is a chain of versions, each known from one reporting date until the next
version replaces it.  Revenue changes only where a version begins or ends, so the
sales are read once, whatever the number of reporting dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.dedup import DELIVERY_ORDER, feed_missing_to_null, keep_latest_of_few
from ledgerloom.operators.joins import spread_join
from ledgerloom.operators.lineage import HOT_KEYS, exact_amount
from ledgerloom.operators.marts import to_cents
from ledgerloom.operators.warehouse import clean_transactions
from ledgerloom.schemas import LANDING_COLUMNS


def reporting_date(received: str = "received_at"):
    """The first day of the month after a row arrived: when reports first know it."""
    return F.add_months(F.trunc(F.col(received).cast("date"), "month"), 1)


def sale_versions(feed: DataFrame) -> DataFrame:
    """Cleaned versions of every raw sale, with the reporting dates ``since`` and ``until`` between which each counts.

    Of the versions that arrive before one reporting date the latest counts; the last has no ``until``.
    """
    clean = feed_missing_to_null(feed).where("transaction_id is not null").withColumn("since", reporting_date())
    latest = keep_latest_of_few(clean, ["transaction_id", "since"], DELIVERY_ORDER)
    cleaned = clean_transactions(latest.withColumn("load_timestamp", F.col("received_at")).select(*LANDING_COLUMNS))
    life = Window.partitionBy("source_id").orderBy("since")
    return cleaned.withColumn("since", reporting_date("load_timestamp")).withColumn("until", F.lead("since").over(life))


def revenue_changes(versions: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Signed changes of priced sales and their amount per month and reporting date.

    Raw sales may share a hashed key, of which the latest one counts.  What counts for a key is
    worked out at each date where one of its versions begins or ends.
    """
    sales = versions.select(
        "transaction_id", "since", "until", F.struct("load_timestamp", "source_id", F.col("transaction_date").alias("date"), exact_amount(F.col("quantity"), F.col("price")).alias("amount")).alias("sale")
    )
    ends = F.array_distinct(F.array_compact(F.array("since", "until")))
    dates = sales.select("transaction_id", F.explode(ends).alias("known_at")).groupBy("transaction_id").agg(F.collect_set("known_at").alias("dates"), F.count("*").alias("uses"))
    total = dates.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0]
    dealt = spread_join(sales, dates, ["transaction_id"], "uses", total, HOT_KEYS).withColumn("known_at", F.explode("dates"))
    alive = (F.col("known_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("known_at") < F.col("until")))
    counted = dealt.groupBy("transaction_id", "known_at").agg(F.max(F.when(alive, F.col("sale"))).alias("sale"))
    before = F.lag("sale").over(Window.partitionBy("transaction_id").orderBy("known_at"))
    moved = counted.withColumn("before", before).where(~F.col("sale").eqNullSafe(F.col("before")))
    signed = F.explode(F.array(F.struct("sale", F.lit(1).alias("sign")), F.struct(F.col("before").alias("sale"), F.lit(-1).alias("sign"))))
    changes = moved.select("known_at", signed.alias("change")).select("known_at", "change.sign", "change.sale.date", "change.sale.amount")
    calendar = date_dim.select("date", F.col("year_number").alias("year"), F.col("month_of_year").alias("month"))
    return changes.join(calendar, "date").groupBy("known_at", "year", "month").agg(
        F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("priced"),
        F.sum(F.col("sign") * F.col("amount")).alias("amount"),
    )


def revenue_restatements(feed: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Revenue of each sale month as known at each reporting date, and its change since the one before.

    A month appears from the first date on at which it has a sale.  Its revenue is NULL while
    it has none with quantity and price; the change counts that as 0.
    """
    changes = revenue_changes(sale_versions(feed), date_dim)
    reports = [row[0] for row in feed.select(reporting_date()).distinct().collect()]
    # One row per month and date from here on: small, whatever the number of sales.
    later = F.explode(F.filter(F.array(*map(F.lit, reports)).cast("array<date>"), lambda x: x >= F.col("known_at")))
    known = changes.withColumn("known_at", later).groupBy("known_at", "year", "month").agg(F.sum("priced").alias("priced"), F.sum("amount").alias("amount"))
    revenue = known.select("known_at", "year", "month", F.when(F.col("priced") > 0, to_cents(F.col("amount"))).alias("monthly_revenue"))
    none = F.lit(0).cast("decimal(38,2)")
    before = F.lag("monthly_revenue").over(Window.partitionBy("year", "month").orderBy("known_at"))
    change = F.coalesce("monthly_revenue", none) - F.coalesce(before, none)
    return revenue.select("known_at", "year", "month", "monthly_revenue", change.cast("decimal(38,2)").alias("change"))
