"""Filters by keys that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.key_filters import marked

#: Bits of a filter; 4 MB, whatever the number of keys.
FILTER_BITS = 1 << 25


def _marked(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """All of each row as ``row``, and ``maybe``: whether ``column`` may be among ``keys``; true for all that are."""
    told = marked(rows.select(F.struct("*").alias("row")), F.xxhash64(F.col("row")[column]), keys, F.xxhash64(key), FILTER_BITS)
    return told.withColumnRenamed("_maybe", "maybe")


def likely_in(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``column`` may be among ``keys``; at least all that are.

    Keys are hashed into a bitmap of fixed size, which is broadcast.  A join that
    follows then shuffles few rows it would drop; with very many keys the bitmap fills
    up and lets more rows pass, which costs time but changes no result.
    """
    return _marked(rows, column, keys, key).where("maybe").select("row.*")


def surely_not_in(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """The rows that ``likely_in`` leaves out."""
    return _marked(rows, column, keys, key).where("not maybe").select("row.*")


def without(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` is not among the stored ``keys`` of the same column; few of them move."""
    doubtful = likely_in(rows, column, keys, column).join(keys, column, "left_anti").select(rows.columns)
    return surely_not_in(rows, column, keys, column).unionByName(doubtful)
