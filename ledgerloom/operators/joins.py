"""Joins that keep hot keys spread over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(rows: DataFrame, table: DataFrame, on: list[str], uses: str, total: int, most: int) -> DataFrame:
    """Join ``rows`` with the one row that ``table`` has for their key; rows of hot keys do not move.

    ``uses`` names the table's column of how often a key is used, ``total`` is at least
    their sum.  Keys with more than one in ``most`` of all uses are hot; there are fewer
    than ``most`` of them, which are broadcast.
    """
    hot = F.col(uses) * most > total
    near = F.broadcast(table.where(hot))
    far = rows.join(near.select(on), on, "left_anti").join(table.where(~hot), on)
    return rows.join(near, on).unionByName(far)
