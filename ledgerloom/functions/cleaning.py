"""Missing markers, blank trimming and integer quantities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts that a delivered file uses to say "no value"; matched exactly.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "NULL", "null", "None")


def null_markers(col: Column, markers=MISSING_MARKERS) -> Column:
    """NULL when the whole text equals a marker (case-sensitive, untrimmed)."""
    return F.when(~col.isin(*markers), col)


def null_nan(col: Column) -> Column:
    """NULL for a NaN double; every other value is kept."""
    return F.when(~F.isnan(col), col)


def missing_to_null(
    df: DataFrame,
    text_columns: list[str],
    double_columns: list[str],
    markers=MISSING_MARKERS,
) -> DataFrame:
    """Turn missing-value markers into NULL in place; other columns pass through."""
    exprs = []
    for name in df.columns:
        if name in text_columns:
            exprs.append(null_markers(F.col(name), markers).alias(name))
        elif name in double_columns:
            exprs.append(null_nan(F.col(name)).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)


def blank_to_null(col: Column) -> Column:
    """Trim U+0020 spaces from both ends; an empty result becomes NULL.

    Spark's ``trim`` removes only the space character, so tabs and line
    breaks survive, as do inner spaces, case and Unicode form.
    """
    return F.nullif(F.trim(col), F.lit(""))


def quantity_to_int(col: Column) -> Column:
    """Round half to even to an int; a value outside the int range fails the job in any mode."""
    whole = F.rint(col)
    fits = whole.between(-(2**31), 2**31 - 1) | F.isnan(whole) | whole.isNull()
    return F.when(fits, whole.cast("int")).otherwise(F.raise_error(F.concat(F.lit("quantity out of range: "), col.cast("string"))))
