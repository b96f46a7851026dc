"""Fact-to-dimension joins and the revenue marts.

Revenue is quantity times price, tax excluded.  Prices are rounded to
``PRICE_SCALE`` places as decimals, summed exactly and only then rounded
half away from zero to cents, so results do not depend on summation order.
An all-NULL group has NULL revenue, not zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.schemas import FACT_COLUMNS

PRICE_SCALE = 4
REVENUE_TYPE = "decimal(38,2)"


def exact_revenue_sum(quantity: Column, price: Column, scale: int = PRICE_SCALE) -> Column:
    """Exact decimal sum of quantity times price rounded to ``scale`` places."""
    return F.sum(quantity.cast("decimal(10,0)") * price.cast(f"decimal(30,{scale})"))


def to_cents(total: Column) -> Column:
    """Round an exact sum half away from zero to cents."""
    return F.round(total, 2).cast(REVENUE_TYPE)


def rounded_revenue(
    df: DataFrame,
    group_by: Sequence[str],
    quantity: str = "quantity",
    price: str = "price",
    out: str = "revenue",
    scale: int = PRICE_SCALE,
) -> DataFrame:
    """Per group: sum of quantity times price, exact, then rounded to cents."""
    return df.groupBy(*group_by).agg(
        to_cents(exact_revenue_sum(F.col(quantity), F.col(price), scale)).alias(out)
    )


def _partial_revenue(fact: DataFrame, key: str, scale: int) -> DataFrame:
    """Exact revenue per join key, computed before the join.

    Combining map-side first shrinks the fact to one row per key, so the
    join shuffles keys instead of sales and a customer with a large share
    of all sales cannot skew the join.
    """
    return fact.groupBy(key).agg(
        exact_revenue_sum(F.col("quantity"), F.col("price"), scale).alias("partial")
    )


def fact_date_join(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Sales whose date is in the calendar, with year, month and quarter.

    Plain equality, so a NULL date matches nothing, not even the calendar's
    NULL row.  The calendar is small and bounded by its range, so Spark
    broadcasts it.
    """
    cal = date_dim.select("date", "year_number", "month_of_year", "quarter_of_year")
    joined = fact.join(cal, fact["transaction_date"] == cal["date"], "inner")
    return joined.select(*[fact[c] for c in FACT_COLUMNS], "year_number", "month_of_year", "quarter_of_year")


def fact_customer_join(fact: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Sales with their customer's details (inner join on the hashed id)."""
    dim = customer_dim.select("id", "first_name", "last_name", "email", "phone")
    joined = fact.join(dim, fact["customer_id"] == dim["id"], "inner")
    return joined.select(
        "transaction_id", "customer_id", "quantity", "price", "first_name", "last_name", "email", "phone"
    )


def fact_location_join(fact: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Sales with the city and country of their location."""
    dim = location_dim.select("id", "city", "country")
    joined = fact.join(dim, fact["customer_location_id"] == dim["id"], "inner")
    return joined.select("transaction_id", "customer_location_id", "quantity", "price", "city", "country")


def agg_sales_monthly(fact: DataFrame, date_dim: DataFrame, scale: int = PRICE_SCALE) -> DataFrame:
    """Revenue per calendar month of dated sales inside the calendar."""
    joined = fact_date_join(fact, date_dim)
    out = joined.groupBy("year_number", "month_of_year", "quarter_of_year").agg(
        to_cents(exact_revenue_sum(F.col("quantity"), F.col("price"), scale)).alias("monthly_revenue")
    )
    return out.select(
        F.col("year_number").alias("year"),
        F.col("month_of_year").alias("month"),
        F.col("quarter_of_year").alias("quarter"),
        "monthly_revenue",
    )


def agg_sales_customer(fact: DataFrame, customer_dim: DataFrame, scale: int = PRICE_SCALE) -> DataFrame:
    """All-time revenue per customer, undated sales included."""
    partial = _partial_revenue(fact, "customer_id", scale)
    joined = partial.join(customer_dim, partial["customer_id"] == customer_dim["id"], "left_semi")
    return joined.select("customer_id", to_cents(F.col("partial")).alias("revenue"))


def agg_sales_country(fact: DataFrame, location_dim: DataFrame, scale: int = PRICE_SCALE) -> DataFrame:
    """All-time revenue per country as written; NULL is its own country."""
    partial = _partial_revenue(fact, "customer_location_id", scale)
    dim = location_dim.select("id", "country")
    joined = partial.join(dim, partial["customer_location_id"] == dim["id"], "inner")
    return joined.groupBy("country").agg(to_cents(F.sum("partial")).alias("monthly_revenue"))


def _revenue_sql(scale: int) -> str:
    return f"CAST(ROUND(SUM(CAST(f.quantity AS DECIMAL(10,0)) * CAST(f.price AS DECIMAL(30,{scale}))), 2) AS {REVENUE_TYPE})"


def monthly_revenue_sql(fact_table: str, date_table: str, scale: int = PRICE_SCALE) -> str:
    """The monthly mart as SQL over two catalog tables, for publishing as a view."""
    return (
        "SELECT d.year_number AS year, d.month_of_year AS month, d.quarter_of_year AS quarter, "
        f"{_revenue_sql(scale)} AS monthly_revenue FROM {fact_table} f JOIN {date_table} d ON f.transaction_date = d.date "
        "GROUP BY d.year_number, d.month_of_year, d.quarter_of_year"
    )


def customer_revenue_sql(fact_table: str, customer_table: str, scale: int = PRICE_SCALE) -> str:
    """The customer mart as SQL over two catalog tables, for publishing as a view."""
    return f"SELECT f.customer_id, {_revenue_sql(scale)} AS revenue FROM {fact_table} f LEFT SEMI JOIN {customer_table} c ON f.customer_id = c.id GROUP BY f.customer_id"


def country_revenue_sql(fact_table: str, location_table: str, scale: int = PRICE_SCALE) -> str:
    """The country mart as SQL over two catalog tables, for publishing as a view."""
    return f"SELECT l.country, {_revenue_sql(scale)} AS monthly_revenue FROM {fact_table} f JOIN {location_table} l ON f.customer_location_id = l.id GROUP BY l.country"
