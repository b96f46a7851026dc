"""Bronze, quarantine, silver, the fact table and the dimensions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import parse_amount
from ledgerloom.functions.cleaning import blank_to_null, quantity_to_int
from ledgerloom.functions.dates import parse_mixed_date
from ledgerloom.functions.keys import KEY_FIELDS, surrogate_key
from ledgerloom.operators.dedup import keep_latest, keep_latest_of_few
from ledgerloom.operators.incremental import load_stamp
from ledgerloom.schemas import CLEANED_TEXT_COLUMNS, FACT_COLUMNS, LANDING_COLUMNS, SILVER_COLUMNS
from ledgerloom.sources.scratch import stored


def bronze_transactions(landing: DataFrame) -> DataFrame:
    """The 15 landing columns, unchanged: a lazy view over landing."""
    return landing.select(*LANDING_COLUMNS)


def missing_quantity(bronze: DataFrame, column: str = "quantity") -> DataFrame:
    """Rows whose quantity is NULL, all columns and the landing stamp unchanged."""
    return bronze.where(F.col(column).isNull()).select(*LANDING_COLUMNS)


def trimmed_text(df: DataFrame, columns=CLEANED_TEXT_COLUMNS) -> DataFrame:
    """Trim spaces from the text columns and turn empty results into NULL."""
    return df.select(
        *[blank_to_null(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def hashed_keys(names: Iterable[str]) -> dict[str, Column]:
    """Hashed keys by name, as expressions over cleaned columns."""
    return {name: surrogate_key(*[F.col(f) for f in KEY_FIELDS[name]]) for name in names}


def clean_transactions(bronze: DataFrame, on_error: str = "null", keys: Iterable[str] = tuple(KEY_FIELDS)) -> DataFrame:
    """Row-level cleaning of bronze: one row per input row.

    Output: ``source_id`` (the raw id), the cleaned text columns, the parsed
    date, integer quantity, double price and tax, the hashed ``keys`` and
    the landing ``load_timestamp``.  Each large expression is computed once
    in its own projection and referenced by name afterwards.
    """
    text = trimmed_text(bronze)
    parsed = text.select(
        F.col("transaction_id").alias("source_id"),
        parse_mixed_date(F.col("transaction_date"), on_error).alias("transaction_date"),
        *[F.col(c) for c in CLEANED_TEXT_COLUMNS if c not in ("transaction_date", "price", "tax")],
        quantity_to_int(F.col("quantity")).alias("quantity"),
        parse_amount(F.col("price"), on_error).alias("price"),
        parse_amount(F.col("tax"), on_error).alias("tax"),
        F.col("load_timestamp"),
    )
    return parsed.select("*", *[key.alias(name) for name, key in hashed_keys(keys).items()])


def reduce_silver_keys(
    cleaned: DataFrame,
    order_by=("load_timestamp", "source_id"),
    on_duplicate: str = "latest",
) -> DataFrame:
    """One row per hashed sale key: the latest stamp, then the greatest raw id."""
    if on_duplicate != "latest":
        return keep_latest(cleaned, ["transaction_id"], list(order_by), on_duplicate)
    # A hash moves as 16 bytes instead of 32 digits.
    packed = cleaned.withColumn("transaction_id", F.unhex("transaction_id"))
    # Cleaning costs much, so it is done once; few sales share a key, and the others stay where they are.
    latest = keep_latest_of_few(stored(packed, "cleaned-sales"), ["transaction_id"], list(order_by))
    return latest.withColumn("transaction_id", F.lower(F.hex("transaction_id")))


def silver_transactions(
    bronze: DataFrame,
    run_ts,
    on_error: str = "null",
    on_duplicate: str = "latest",
) -> DataFrame:
    """Clean bronze into the silver table: 16 columns, one row per hashed key.

    Rows with NULL dates, amounts or quantities are kept.  Raw ids are
    dropped after choosing, among rows sharing a key, the latest landing
    stamp and then the greatest raw id.  Every row is stamped ``run_ts``.
    """
    reduced = reduce_silver_keys(clean_transactions(bronze, on_error, ["transaction_id"]), on_duplicate=on_duplicate)
    # The other keys follow from columns that are kept; hashes do not compress, so they are added after the shuffle.
    reduced = reduced.withColumns(hashed_keys(name for name in KEY_FIELDS if name != "transaction_id"))
    return load_stamp(reduced, run_ts).select(*SILVER_COLUMNS)


def transaction_fct(silver: DataFrame, run_ts) -> DataFrame:
    """The fact table: four keys, date, quantity, price, tax and a new stamp."""
    return load_stamp(silver.select(*FACT_COLUMNS), run_ts)


def customer_dim(silver: DataFrame, run_ts) -> DataFrame:
    """Distinct customers of silver with their hashed id."""
    dims = silver.select(
        F.col("customer_id").alias("id"),
        F.col("customer_first_name").alias("first_name"),
        F.col("customer_last_name").alias("last_name"),
        F.col("customer_email").alias("email"),
        F.col("customer_phone").alias("phone"),
    ).distinct()
    return load_stamp(dims, run_ts)


def product_dim(silver: DataFrame, run_ts) -> DataFrame:
    """Distinct product names of silver with their hashed id."""
    dims = silver.select(
        F.col("product_id").alias("id"), F.col("product_name").alias("name")
    ).distinct()
    return load_stamp(dims, run_ts)


def location_dim(silver: DataFrame, run_ts) -> DataFrame:
    """Distinct city and country pairs of silver with their hashed id."""
    dims = silver.select(
        F.col("customer_location_id").alias("id"),
        F.col("customer_city").alias("city"),
        F.col("customer_country").alias("country"),
    ).distinct()
    return load_stamp(dims, run_ts)
