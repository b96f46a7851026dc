"""Load stamps, high-water marks, incremental filters and keyed merges.

Merges are pure functions: the result is written to a new location and then
published (see ``ledgerloom.sources.tables``), never overwritten in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.key_filters import without_keys


def ts_literal(ts: dt.datetime | str):
    """A timestamp without time zone as a literal column."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    return F.lit(ts).cast("timestamp_ntz")


def load_stamp(df: DataFrame, run_ts, column: str = "load_timestamp") -> DataFrame:
    """Overwrite the stamp of every row with the time of the current write."""
    return df.withColumn(column, ts_literal(run_ts))


def high_water_mark(df: DataFrame, column: str = "load_timestamp") -> DataFrame:
    """One row with ``mark``: the newest stamp, NULL for an empty table."""
    return df.agg(F.max(column).alias("mark"))


def read_mark(df: DataFrame | None, column: str = "load_timestamp"):
    """The newest stamp as a Python value (None without a target or rows)."""
    if df is None:
        return None
    return high_water_mark(df, column).first()["mark"]


def incremental_filter(source: DataFrame, mark, column: str = "load_timestamp") -> DataFrame:
    """Rows stamped strictly after ``mark``; every row when the mark is None.

    The mark is a literal, so the comparison reaches the Parquet scan as a
    pushed filter.
    """
    if mark is None:
        return source
    return source.where(F.col(column) > ts_literal(mark))


def incremental_merge(target: DataFrame | None, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace whole target rows whose key is in ``delta``, insert the rest.

    Nothing is deleted; with no target the result is the delta.  The delta
    must hold one row per key.  Both are read several times, so store them first if they
    are costly; target rows that the delta leaves alone do not move.
    """
    if target is None:
        return delta
    keys = list(keys)
    return without_keys(target, delta, keys).unionByName(delta.select(*target.columns))
