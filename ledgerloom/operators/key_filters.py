"""Telling most rows apart by a small filter of hashed keys, so that they need not move."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a filter; 8 MB.
FILTER_BITS = 1 << 26
#: Bits of a filter for very many keys, at most; 64 MB.
MOST_BITS = 1 << 29


def filter_bits(keys: int) -> int:
    """Bits with which a filter of so many keys marks few other rows: eight a key, within limits."""
    return min(MOST_BITS, max(FILTER_BITS, 1 << (8 * keys).bit_length()))


def marked(rows: DataFrame, hashed: Column, keys: DataFrame, key: Column, bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` with ``_maybe``: whether the hash of a row may be among those of ``keys``; true for all that are.

    Hashes are kept in a bitmap, which is broadcast.  With very many keys it fills up and
    marks more rows, which costs time but changes no result.
    """

    def place(hash_: Column) -> Column:
        return F.pmod(hash_, F.lit(bits))

    bitmaps = keys.groupBy(F.bitmap_bucket_number(place(key)).alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place(key))).alias("_bits"))
    placed = rows.select("*", F.bitmap_bucket_number(place(hashed)).alias("_part"), F.bitmap_bit_position(place(hashed)).alias("_place"))
    found = F.expr("(cast(conv(hex(substring(_bits, cast(_place div 8 as int) + 1, 1)), 16, 10) as int) >> cast(_place % 8 as int)) & 1 = 1")
    return placed.join(F.broadcast(bitmaps), "_part", "left").select(*rows.columns, F.coalesce(found, F.lit(False)).alias("_maybe"))


def by_repeated_key(rows: DataFrame, keys: Sequence[str | Column]) -> tuple[DataFrame, DataFrame]:
    """(rows whose key occurs once, the others and a few more); ``rows`` are read three times.

    Only a short hash of each key moves to find out which keys repeat.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(*keys), 24)
    repeated = rows.select(hashed.alias("key")).groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    told = marked(rows, F.xxhash64(hashed), repeated, F.xxhash64("key"))
    return told.where("not _maybe").drop("_maybe"), told.where("_maybe").drop("_maybe")


def without_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows whose key is not among ``keys``; of the others' columns none but those of few rows move.

    ``keys`` are counted first, so that the filter has room for them.
    """
    told = marked(rows, F.xxhash64(*on), keys, F.xxhash64(*on), filter_bits(keys.count()))
    doubtful = told.where("_maybe").drop("_maybe").join(keys.select(*on), list(on), "left_anti")
    return told.where("not _maybe").drop("_maybe").unionByName(doubtful.select(rows.columns))
