"""Checking feed rows against the landing table's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.schemas import CSV_COLUMNS, landing_limits


def reject_reason(df: DataFrame, key: str = "transaction_id", limits: dict[str, int] | None = None):
    """Column naming why a row cannot be loaded, NULL for loadable rows.

    'null_key' for a NULL key, else 'too_long:<column>' for the first column
    (in CSV order) longer than its limit, counted in code points untrimmed.
    """
    limits = landing_limits() if limits is None else limits
    expr = F.when(F.col(key).isNull(), F.lit("null_key"))
    for c in CSV_COLUMNS:
        if c in limits and c in df.columns:
            expr = expr.when(F.char_length(F.col(c)) > limits[c], F.lit(f"too_long:{c}"))
    return expr


def conform_landing(df: DataFrame, key: str = "transaction_id", limits=None) -> DataFrame:
    """Every input row unchanged plus ``reject_reason``; nothing is altered or truncated."""
    return df.withColumn("reject_reason", reject_reason(df, key, limits))


def split_rejects(df: DataFrame, key: str = "transaction_id", limits=None):
    """(accepted rows, rejected rows with their reason)."""
    judged = conform_landing(df, key, limits)
    accepted = judged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = judged.where(F.col("reject_reason").isNotNull())
    return accepted, rejected
