"""Scalar expressions on small rows built here, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import number_words as nw
from ledgerloom.functions.amounts import parse_amount
from ledgerloom.functions.cleaning import blank_to_null, missing_to_null, quantity_to_int
from ledgerloom.functions.dates import parse_mixed_date
from ledgerloom.functions.keys import surrogate_key


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_blank_to_null_trims_only_spaces(spark):
    rows = one_col(spark, [" x ", "   ", "\tx", None, "a  b", "Ünï "]).select(blank_to_null(F.col("v")).alias("o"))
    assert [r.o for r in rows.collect()] == ["x", None, "\tx", None, "a  b", "Ünï"]


def test_missing_markers_exact(spark):
    df = spark.createDataFrame(
        [(m, float("nan")) for m in ["", "NA", "N/A", "n/a", "NaN", "NULL", "null", "None"]]
        + [(" NA", 1.0), ("na", 2.0), ("unknown", None), ("   ", 3.0)],
        "t string, d double",
    )
    out = missing_to_null(df, ["t"], ["d"]).collect()
    assert [r.t for r in out[:8]] == [None] * 8
    assert [r.d for r in out[:8]] == [None] * 8
    assert [r.t for r in out[8:]] == [" NA", "na", "unknown", "   "]
    twice = missing_to_null(missing_to_null(df, ["t"], ["d"]), ["t"], ["d"]).collect()
    assert twice == out


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("2024-04-03", dt.date(2024, 4, 3)),
        ("03-04-2024", dt.date(2024, 4, 3)),
        ("03/04/2024", dt.date(2024, 4, 3)),
        ("2024/04/03", dt.date(2024, 4, 3)),
        ("03-04-24", dt.date(2024, 4, 3)),
        ("2024-04-03 23:59:59", dt.date(2024, 4, 3)),
        ("01-02-69", dt.date(2069, 2, 1)),
        ("01-02-70", dt.date(1970, 2, 1)),
        ("3 April 2024", None),
        ("2024-4-3", None),
        ("2024-04-03\n", None),
        ("2024-04-03T10:00:00", None),
        ("04-30-2024", None),
        ("31-02-2024", None),
        (None, None),
    ],
)
def test_parse_mixed_dates(spark, raw, expected):
    out = one_col(spark, [raw]).select(parse_mixed_date(F.col("v")).alias("d")).first().d
    assert out == expected


def test_impossible_date_raises(spark):
    df = one_col(spark, ["31-02-2024"]).select(parse_mixed_date(F.col("v"), on_error="raise").alias("d"))
    with pytest.raises(Exception):
        df.collect()


def test_quantity_rounds_half_to_even(spark):
    df = one_col(spark, [2.5, 3.5, 2.7, -0.5, None, 0.0, -1.0], "double")
    assert [r.q for r in df.select(quantity_to_int(F.col("v")).alias("q")).collect()] == [2, 4, 3, 0, None, 0, -1]
    with pytest.raises(Exception):
        one_col(spark, [3e10], "double").select(quantity_to_int(F.col("v"))).collect()


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("Twenty-One", 21.0),
        ("one hundred and fifty", 150.0),
        ("minus five", -5.0),
        ("-five", 5.0),
        ("two hundred thousand", 200000.0),
        ("one hundred and one", 101.0),
        ("One Hundred Sixteen", 116.0),
        ("TWENTY NINE", 29.0),
        ("three hundred thousand", None),
        ("a hundred", None),
        ("one  hundred", None),
        ("free", None),
        ("-", None),
        ("1e3", 1000.0),
        ("-12.50", -12.5),
        ("12abc", None),
        ("1,200", None),
        ("1d", None),
        ("$45.00", None),
        ("10 EUR", None),
        (None, None),
    ],
)
def test_parse_amounts(spark, raw, expected):
    assert one_col(spark, [raw]).select(parse_amount(F.col("v")).alias("a")).first().a == expected


def test_unreadable_amount_raises(spark):
    with pytest.raises(Exception):
        one_col(spark, ["12abc"]).select(parse_amount(F.col("v"), on_error="raise")).collect()


@pytest.mark.parametrize(
    "n,text",
    [
        (0, "zero"),
        (42, "forty two"),
        (105, "one hundred and five"),
        (120, "one hundred twenty"),
        (2001, "two thousand one"),
        (105000, "one hundred and five thousand"),
        (200000, "two hundred thousand"),
        (1_000_000, "one million"),
    ],
)
def test_spelling(spark, n, text):
    assert one_col(spark, [n], "long").select(nw.spell_whole(F.col("v")).alias("s")).first().s == text


def test_spell_number_sign_and_cents(spark):
    df = one_col(spark, [2.5, -1.0, 0.0, None, 2.999], "double")
    assert [r.s for r in df.select(nw.spell_number(F.col("v")).alias("s")).collect()] == [
        "two", "minus one", "zero", None, "three"]


def test_every_spelling_reads_back(spark):
    df = spark.range(nw.MAX_READING + 1).select(F.col("id"), nw.spell_whole(F.col("id")).alias("s"))
    checked = df.select(
        (nw.words_to_number(F.col("s")) == F.col("id")).alias("same"),
        (nw.words_to_number(F.upper(F.col("s"))) == F.col("id")).alias("upper"),
        (nw.words_to_number(nw.strip_and(F.col("s"))) == F.col("id")).alias("no_and"),
    )
    bad = checked.where(~(F.col("same") & F.col("upper") & F.col("no_and"))).count()
    assert bad == 0
    assert df.select("s").distinct().count() == nw.MAX_READING + 1


def test_surrogate_key_examples(spark):
    df = spark.createDataFrame([("Product A",), (None,), ("Spot EUR/USD 1M",)], "p string")
    keys = [r.k for r in df.select(surrogate_key(F.col("p")).alias("k")).collect()]
    assert keys == [
        "66b1ea4466beb378b3dd9ed31129771c",
        "f14cc5cdce0420f4a5a6b6d9d7b85f39",
        "d4caa2b23b29f692c8d9da4a71c059d3",
    ]
    pair = spark.createDataFrame([("a-b", "c"), ("a", "b-c")], "x string, y string")
    assert pair.select(surrogate_key(F.col("x"), F.col("y"))).distinct().count() == 1


def test_every_shape_round_trips(spark):
    import random

    rng = random.Random(7)
    days = [dt.date(1970, 1, 1) + dt.timedelta(days=rng.randrange(0, 36500)) for _ in range(400)]
    days = [d for d in days if d.year < 2070]
    shapes = [
        lambda d: d.strftime("%Y-%m-%d"),
        lambda d: d.strftime("%d-%m-%Y"),
        lambda d: d.strftime("%d/%m/%Y"),
        lambda d: d.strftime("%Y/%m/%d"),
        lambda d: d.strftime("%d-%m-%y"),
        lambda d: d.strftime("%Y-%m-%d 13:45:59"),
    ]
    rows = [(shape(d), d) for d in days for shape in shapes]
    df = spark.createDataFrame(rows, "raw string, want date")
    bad = df.where(parse_mixed_date(F.col("raw")) != F.col("want")).count()
    assert bad == 0


def test_quantity_out_of_range_fails_without_ansi_mode(spark):
    from ledgerloom.functions.cleaning import quantity_to_int

    frame = spark.createDataFrame([(3e10,)], "q double")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="out of range"):
            frame.select(quantity_to_int(F.col("q"))).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_duplicate_keys_fail_even_when_only_counted(spark):
    from ledgerloom.operators.dedup import keep_latest

    frame = spark.createDataFrame([(1, 2), (1, 3)], "k int, v int")
    with pytest.raises(Exception, match="duplicate key"):
        keep_latest(frame, ["k"], ["v"], on_duplicate="raise").count()


@pytest.mark.parametrize(
    "n, text",
    [
        (10**12, "one trillion"),
        (10**12 + 5, "one trillion five"),
        (2_000_003_000_000_017, "two quadrillion three billion seventeen"),
        (9_007_199_254_740_993, "nine quadrillion seven trillion one hundred ninety nine billion "
         "two hundred fifty four million seven hundred forty thousand nine hundred ninety three"),
    ],
)
def test_large_numbers_are_spelled_and_read_back(spark, n, text):
    df = one_col(spark, [n], "long").select("v", nw.spell_whole(F.col("v")).alias("s"))
    row = df.select("s", nw.words_to_number(F.col("s"), 10**18 - 1).alias("back"), nw.words_to_number(F.col("s")).alias("small")).first()
    assert (row.s, row.back, row.small) == (text, n, None)


def test_groups_out_of_order_spell_nothing(spark):
    phrases = ["one thousand two million", "five million million", "one two", "million", "zero million", ""]
    df = one_col(spark, phrases).select(nw.words_to_number(F.col("v"), 10**12).alias("n"))
    assert [r.n for r in df.collect()] == [None] * len(phrases)
