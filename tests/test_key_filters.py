"""Rows whose key is alone stay in place; the results are those of moving all rows."""

from collections import Counter

from ledgerloom.operators.dedup import keep_latest, keep_latest_of_few
from ledgerloom.operators.incremental import incremental_merge
from ledgerloom.operators.key_filters import FILTER_BITS, MOST_BITS, by_repeated_key, filter_bits, without_keys


def _rows(spark):
    repeated = [("k1", 2, "late"), ("k1", 1, "early"), ("k2", 5, None), ("k2", 5, "b"), (None, 1, "x"), (None, 2, "y")]
    return spark.createDataFrame([(f"id{i}", i, "once") for i in range(2000)] + repeated, "id string, at int, value string")


def test_rows_of_unique_keys_do_not_move(spark):
    alone, others = by_repeated_key(_rows(spark), ["id"])
    assert 6 <= others.count() < 20
    assert alone.count() + others.count() == 2006


def test_latest_of_few_repeated_keys(spark):
    rows = _rows(spark)
    assert Counter(keep_latest_of_few(rows, ["id"], ["at"]).collect()) == Counter(keep_latest(rows, ["id"], ["at"]).collect())


def test_merge_moves_only_rows_that_the_delta_may_replace(spark):
    rows = _rows(spark)
    delta = spark.createDataFrame([("id7", 9, "new"), ("k1", 9, "new"), ("other", 9, "new")], "id string, at int, value string")
    assert Counter(without_keys(rows, delta, ["id"]).collect()) == Counter(rows.join(delta, "id", "left_anti").collect())
    merged = incremental_merge(rows, delta, ["id"])
    assert merged.count() == 2006 - 3 + 3
    assert merged.where("value = 'new'").count() == 3


def test_filters_grow_with_their_keys():
    assert filter_bits(1000) == FILTER_BITS
    for keys in (20_000_000, 60_000_000):
        assert 8 * keys <= filter_bits(keys) <= MOST_BITS
    assert filter_bits(10**10) == MOST_BITS
