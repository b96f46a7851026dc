"""Keeping one row per key: the latest version wins.

Implemented as one aggregation of ``max(struct(order, row))`` per key rather
than a ``row_number`` window: the aggregation combines map-side, so a key
that holds a large share of all rows is reduced to one row per task before
the shuffle instead of landing whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import missing_to_null
from ledgerloom.operators.key_filters import by_repeated_key
from ledgerloom.schemas import CSV_COLUMNS, NUMERIC_RAW_COLUMNS, TEXT_RAW_COLUMNS

#: Later versions of a sale are greater in these columns.
DELIVERY_ORDER = ["received_at", "source_file", *CSV_COLUMNS]


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    on_duplicate: str = "latest",
) -> DataFrame:
    """One row per key: the greatest by ``order_by``, then by every other column.

    Comparison is ascending with NULL lowest, text by code points, so the
    choice never depends on partitioning.  With ``on_duplicate='raise'`` the
    job fails as soon as a key occurs twice.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    # One struct holds the order, then the remaining columns as tie-breakers;
    # the kept row is read back from it by name.
    fields, named = [], set()
    for i, c in enumerate(order_by):
        if isinstance(c, str) and c in keys:
            continue  # the same in every row of a group; a copy would only move along
        if isinstance(c, str) and c in payload and c not in named:
            fields.append(F.col(c).alias(c))
            named.add(c)
        else:
            fields.append(_as_col(c).alias(f"_o{i}"))
    fields += [F.col(c).alias(c) for c in payload if c not in named]
    agg = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"), F.count(F.lit(1)).alias("_n"))
    key_cols = [F.col(k) for k in keys]
    if on_duplicate == "raise":
        # A filter is evaluated whichever columns the caller reads.
        message = F.concat(F.lit("duplicate key: "), F.coalesce(F.col(keys[0]).cast("string"), F.lit("NULL")))
        agg = agg.where(F.when(F.col("_n") > 1, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    elif on_duplicate != "latest":
        raise ValueError("on_duplicate must be 'latest' or 'raise'")
    out = agg.select(*key_cols, *[F.col("_best")[c].alias(c) for c in payload])
    return out.select(*df.columns)


def keep_latest_of_few(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """``keep_latest`` for rows of which few share a key: the others stay where they are.

    ``df`` is read several times, so it should cost little.
    """
    alone, others = by_repeated_key(df, keys)
    return alone.unionByName(keep_latest(others, keys, order_by))


def feed_missing_to_null(feed: DataFrame) -> DataFrame:
    """Missing markers to NULL in the text columns, NaN to NULL in the doubles."""
    return missing_to_null(feed, TEXT_RAW_COLUMNS, NUMERIC_RAW_COLUMNS)


def resolve_duplicate_keys(feed: DataFrame, on_duplicate: str = "latest") -> DataFrame:
    """One row per raw transaction id of a feed: the latest delivered version.

    Markers become NULL and rows without an id are left out.  The winner has
    the latest ``received_at``, then the greatest ``source_file``, then the
    greatest values column by column in CSV order.  Ids compare exactly.
    """
    clean = feed_missing_to_null(feed).where(F.col("transaction_id").isNotNull())
    return latest_feed_version(clean, on_duplicate)


def latest_feed_version(feed: DataFrame, on_duplicate: str = "latest") -> DataFrame:
    """``keep_latest`` on an already cleaned feed, ordered by delivery."""
    if on_duplicate == "latest":
        return keep_latest_of_few(feed, ["transaction_id"], DELIVERY_ORDER)
    return keep_latest(feed, ["transaction_id"], DELIVERY_ORDER, on_duplicate)
