"""Who buys what, where and when: cube, retention, price outliers, countries under one name."""

from __future__ import annotations

import unicodedata
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import spread_join
from ledgerloom.operators.lineage import HOT_KEYS, exact_amount
from ledgerloom.operators.marts import PRICE_SCALE, exact_revenue_sum, to_cents

#: Countries' own and short names, in lower case, with the name they go by here.
COUNTRY_NAMES = {
    "usa": "united states",
    "uk": "united kingdom",
    "great britain": "united kingdom",
    "deutschland": "germany",
    "españa": "spain",
    "italia": "italy",
    "holland": "netherlands",
    "the netherlands": "netherlands",
    "schweiz": "switzerland",
    "sverige": "sweden",
    "norge": "norway",
    "danmark": "denmark",
    "polska": "poland",
    "turkey": "türkiye",
    "brasil": "brazil",
    "méxico": "mexico",
    "日本": "japan",
    "대한민국": "south korea",
    "aotearoa new zealand": "new zealand",
    "uae": "united arab emirates",
    "ivory coast": "côte d'ivoire",
    "україна": "ukraine",
    "ísland": "iceland",
}
#: Prices are ranked in ranges first; this many ranges for each factor e of the price.
RANGES = 64
#: Outliers lie further outside the middle half of a product's prices than this many times its width.
FENCE = 3


def _month(date_dim: DataFrame) -> DataFrame:
    """Each calendar day with the number of its month, counted from year 0."""
    return date_dim.where("date is not null").select("date", (F.col("year_number") * 12 + F.col("month_of_year") - 1).cast("int").alias("month_no"))


def _cube_level(by: tuple[bool, ...]) -> Column:
    """A row's group at one level of the cube: NULL in the columns by which the level does not divide."""
    columns = ("month_no", "country", "product")
    told = (F.lit(kept).alias(name) for kept, name in zip(by, ("by_month", "by_country", "by_product")))
    return F.struct(*told, *(F.when(F.lit(kept), F.col(c)).alias(c) for kept, c in zip(by, columns)))


def sales_cube(silver: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Sales, different customers and revenue by every combination of month, country and product.

    ``by_month``, ``by_country`` and ``by_product`` tell what a row is divided by.  In those
    columns NULL is a group of its own: sales outside the calendar, without a country or a name.
    """
    dated = silver.join(_month(date_dim), F.col("transaction_date") == F.col("date"), "left")
    # Customers are only told apart and counted, for which 16 bytes are enough.
    named = dated.withColumnsRenamed({"customer_country": "country", "product_name": "product"}).withColumn("customer", F.unhex(F.md5("customer_id")))
    # One row per customer and finest group before the cube multiplies rows by its eight levels.
    finest = named.groupBy("month_no", "country", "product", "customer").agg(F.count("*").alias("n"), exact_revenue_sum(F.col("quantity"), F.col("price")).alias("amount"))
    # A customer's rows meet in one task, which counts the customer once per group; only the groups' counts move after that.
    tasks = int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = F.array(*(_cube_level(by) for by in product((True, False), repeat=3)))
    each = finest.repartition(tasks, "customer").select("customer", "n", "amount", F.inline(levels))
    group = ["by_month", "by_country", "by_product", "month_no", "country", "product"]
    buyers = each.groupBy("customer", *group).agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    cube = buyers.groupBy(*group).agg(F.sum("n").alias("sales"), F.count("customer").alias("customers"), to_cents(F.sum("amount")).alias("revenue"))
    year, month = F.floor(F.col("month_no") / 12).cast("int"), (F.col("month_no") % 12 + 1).cast("int")
    return cube.select("by_month", "by_country", "by_product", year.alias("year"), month.alias("month"), "country", "product", "sales", "customers", "revenue")


def customer_retention(silver: DataFrame, persons: DataFrame, date_dim: DataFrame) -> DataFrame:
    """How many people of each month's new buyers buy again in later months, and for how much.

    ``persons`` maps customer_id to person_id.  Sales outside the calendar do not count.
    """
    dated = silver.join(_month(date_dim), F.col("transaction_date") == F.col("date"))
    # Customers and people are only told apart, for which 16 bytes are enough.
    packed = {name: F.unhex(F.md5(name)) for name in ("customer_id", "person_id")}
    per_customer = dated.withColumn("customer_id", packed["customer_id"]).groupBy("customer_id", "month_no").agg(exact_revenue_sum(F.col("quantity"), F.col("price")).alias("amount"))
    months = per_customer.join(persons.withColumns(packed), "customer_id").groupBy("person_id", "month_no").agg(F.sum("amount").alias("amount"))
    first = months.withColumn("cohort_no", F.min("month_no").over(Window.partitionBy("person_id")))
    later = (F.col("month_no") - F.col("cohort_no")).alias("months_later")
    active = first.groupBy("cohort_no", later).agg(F.count("*").alias("active"), to_cents(F.sum("amount")).alias("revenue"))
    # Everyone buys in the month of their first sale, so its buyers are the whole cohort.
    people = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("cohort_no"))
    cohort = F.make_date(F.floor(F.col("cohort_no") / 12).cast("int"), F.col("cohort_no") % 12 + 1, F.lit(1))
    return active.select(cohort.alias("cohort"), "months_later", people.alias("people"), "active", "revenue")


def price_limits(sales: DataFrame) -> DataFrame:
    """Per product ``low`` and ``high``, the limits of usual prices, and ``priced``, its number of sales.

    The limits lie ``FENCE`` times the distance between the quartiles outside them.  Quartiles are
    exact: sales are counted in ranges of similar prices first, and only the range that
    holds a quartile is ranked price by price, so no task sorts all prices of a product.
    """
    bucket = (F.signum("price") * F.floor(F.log1p(F.abs("price").cast("double")) * RANGES)).cast("int")
    prices = sales.groupBy("product_id", "price").agg(F.count("*").alias("n")).withColumn("range", bucket)
    ranges = prices.groupBy("product_id", "range").agg(F.sum("n").alias("held"))
    upward = Window.partitionBy("product_id").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranges.withColumn("upto", F.sum("held").over(upward)).withColumn("priced", F.sum("held").over(Window.partitionBy("product_id")))

    def reaches(count: Column, quarters: int) -> Column:
        return count * 4 >= F.col("priced") * quarters

    before = F.col("upto") - F.col("held")
    holding = [F.when(reaches(F.col("upto"), q) & ~reaches(before, q), F.lit(q)) for q in (1, 3)]
    wanted = ranges.select("product_id", "range", "priced", before.alias("before"), F.explode(F.array_compact(F.array(*holding))).alias("quarters"))
    within = Window.partitionBy("product_id", "range", "quarters").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    ranked = prices.join(wanted, ["product_id", "range"]).withColumn("upto", F.col("before") + F.sum("n").over(within))
    reached = F.col("upto") * 4 >= F.col("priced") * F.col("quarters")
    quartiles = ranked.where(reached).groupBy("product_id").agg(
        F.max("priced").alias("priced"), *(F.min(F.when(F.col("quarters") == q, F.col("price"))).alias(f"q{q}") for q in (1, 3))
    )
    reach = FENCE * (F.col("q3") - F.col("q1"))
    exact = f"decimal(38,{PRICE_SCALE})"
    return quartiles.select("product_id", "priced", (F.col("q1") - reach).cast(exact).alias("low"), (F.col("q3") + reach).cast(exact).alias("high"))


def price_outliers(silver: DataFrame, limits: DataFrame) -> DataFrame:
    """Sales priced outside their product's ``limits``, a stored result of ``price_limits``, with their revenue."""
    total = limits.agg(F.coalesce(F.sum("priced"), F.lit(0))).first()[0]
    judged = spread_join(priced_sales(silver), limits, ["product_id"], "priced", total, HOT_KEYS)
    outside = judged.where((F.col("price") < F.col("low")) | (F.col("price") > F.col("high")))
    return outside.select("transaction_id", "product_name", "price", "low", "high", to_cents(exact_amount(F.col("quantity"), F.col("price"))).alias("revenue"))


def priced_sales(silver: DataFrame) -> DataFrame:
    """Sales that have a price, as an exact decimal rounded half away from zero."""
    price = F.col("price").cast(f"decimal(30,{PRICE_SCALE})").cast(f"decimal(38,{PRICE_SCALE})")
    return silver.select("transaction_id", "product_id", "product_name", "quantity", price.alias("price")).where("price is not null")


def country_name(written: str | None) -> str | None:
    """The one name of a country however it is written; None for blank text."""
    plain = unicodedata.normalize("NFC", written or "").lower().replace(".", "").replace("’", "'").strip()
    return COUNTRY_NAMES.get(plain, plain) or None


def country_names(silver: DataFrame) -> DataFrame:
    """Map every spelling of a country in silver to the country's one name: (customer_country, country)."""

    @F.pandas_udf("string")
    def unified(written: pd.Series) -> pd.Series:
        return written.map(country_name)

    spellings = silver.select("customer_country").where("customer_country is not null").distinct()
    return spellings.select("customer_country", unified("customer_country").alias("country"))


def revenue_per_country(silver: DataFrame, names: DataFrame) -> DataFrame:
    """Spellings, sales and revenue per country; sales are summed per spelling before the join."""
    written = silver.groupBy("customer_country").agg(F.count("*").alias("n"), exact_revenue_sum(F.col("quantity"), F.col("price")).alias("amount"))
    return written.join(names, "customer_country", "left").groupBy("country").agg(
        F.count("customer_country").alias("spellings"), F.sum("n").alias("sales"), to_cents(F.sum("amount")).alias("revenue")
    )
