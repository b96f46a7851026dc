"""Which customers are the same person, by the emails and phones they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.components import HUBS, components
from ledgerloom.operators.joins import spread_join
from ledgerloom.operators.key_filters import by_repeated_key
from ledgerloom.operators.marts import exact_revenue_sum, to_cents
from ledgerloom.sources.scratch import Scratch

#: Shorter runs of digits are no phone number.
PHONE_DIGITS = 7


def email_key(email: Column) -> Column:
    """An email without regard to the case of A-Z; NULL for text without an '@'."""
    folded = F.translate(email, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.contains(email, F.lit("@")), folded)


def phone_key(phone: Column) -> Column:
    """A phone's digits 0-9 in order; NULL when there are fewer than ``PHONE_DIGITS``."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= PHONE_DIGITS, digits)


def customer_persons(silver: DataFrame) -> DataFrame:
    """Map each customer to a person: (customer_id, person_id), the person's least customer_id.

    Customers are one person when a chain of shared emails and phones connects them.
    """
    contacts = F.array(F.concat(F.lit("email "), email_key(F.col("customer_email"))), F.concat(F.lit("phone "), phone_key(F.col("customer_phone"))))
    links = silver.select("customer_id", F.explode(contacts).alias("contact")).where("contact is not null")
    with Scratch(silver.sparkSession) as scratch:
        # A contact moves as a hash of 16 bytes.
        links = scratch.stored(links.select("customer_id", F.unhex(F.md5("contact")).alias("contact")).distinct(), "contacts")
        # Most contacts belong to one customer and link nobody; the customers of the others are linked to the least of them.
        shared = scratch.stored(by_repeated_key(links, ["contact"])[1], "shared-contacts")
        least = shared.groupBy("contact").agg(F.min("customer_id").alias("least"), F.count("*").alias("links"))
        pairs = spread_join(shared, least, ["contact"], "links", shared.count(), HUBS)
        named = components(pairs, "customer_id", "least").select(F.col("node").alias("customer_id"), F.col("component").alias("person_id"))
    every = silver.select("customer_id").distinct()
    return every.join(named, "customer_id", "left").select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))


def revenue_per_person(silver: DataFrame, persons: DataFrame) -> DataFrame:
    """Customers, sales and revenue per person; sales are summed per customer before the join."""
    per_customer = silver.groupBy("customer_id").agg(F.count("*").alias("sales"), exact_revenue_sum(F.col("quantity"), F.col("price")).alias("revenue"))
    return per_customer.join(persons, "customer_id").groupBy("person_id").agg(
        F.count("*").alias("customers"), F.sum("sales").alias("sales"), to_cents(F.sum("revenue")).alias("revenue")
    )
