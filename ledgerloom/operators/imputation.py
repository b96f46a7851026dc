"""Fill in missing quantities from what is known of the product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import blank_to_null
from ledgerloom.operators.joins import spread_join

#: So many sales of average quantity count towards each product's mean, so that rare products stay near the average.
PRIOR_SALES = 50
HOT_PRODUCTS = 1 << 12


def impute_quantity(landing: DataFrame, is_test: Column) -> DataFrame:
    """Estimate the quantity of rows that lack one, and of test rows as if they did.

    Each product's mean quantity is learned from the rows that have a quantity and are not test
    rows, drawn towards the mean of all by ``PRIOR_SALES``.  Products are compared trimmed and in
    lower case; unnamed and unseen ones take the mean of all, and so does every row when there
    is nothing to learn from but 0.  Returns transaction_id, ``role`` ('missing' or 'test'), quantity
    and ``imputed``.
    """
    role = F.when(F.col("quantity").isNull(), "missing").when(is_test, "test").otherwise("known")
    rows = landing.select("transaction_id", F.lower(blank_to_null(F.col("product_name"))).alias("product"), "quantity", role.alias("role"))
    known = rows.where("role = 'known'")
    mean = known.agg(F.avg("quantity")).first()[0] or 0.0
    products = known.where("product is not null").groupBy("product").agg(F.count("*").alias("sales"), F.sum("quantity").alias("units"))
    learned = products.select("product", "sales", ((F.col("units") + PRIOR_SALES * mean) / (F.col("sales") + PRIOR_SALES)).alias("imputed"))
    wanted = rows.where("role != 'known'")
    total = learned.agg(F.coalesce(F.sum("sales"), F.lit(0))).first()[0]
    seen = spread_join(wanted, learned, ["product"], "sales", total, HOT_PRODUCTS)
    unseen = wanted.join(learned.select("product"), "product", "left_anti").withColumn("imputed", F.lit(mean))
    columns = ["transaction_id", "role", "quantity", "imputed"]
    return seen.select(columns).unionByName(unseen.select(columns))


def imputation_error(imputed: DataFrame, known_mean: float | None = None) -> DataFrame:
    """Root mean square error over the test rows, and that of always answering with their mean."""
    error = F.sqrt(F.avg(F.pow(F.col("imputed") - F.col("quantity"), 2)))
    constant = F.stddev_pop("quantity") if known_mean is None else F.sqrt(F.avg(F.pow(F.lit(known_mean) - F.col("quantity"), 2)))
    return imputed.where("role = 'test'").agg(F.count("*").alias("rows"), error.alias("error"), constant.alias("constant_error"))
