"""Dates written in mixed formats, read by the shape of the value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes, tested in this order; the first match wins.  Each entry
# is (name, anchored pattern).  ``\z`` anchors at the very end, so a value
# with a trailing line break matches nothing.
DATE_SHAPES = [
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    ("dd-MM-yyyy", r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"),
    ("dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
    ("yyyy/MM/dd", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"),
    ("dd-MM-yy", r"^[0-9]{2}-[0-9]{2}-[0-9]{2}\z"),
    ("yyyy-MM-dd HH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
]

# Two-digit years below this pivot are read as 20xx, the others as 19xx.
SHORT_YEAR_PIVOT = 70


def _canonical(col: Column, shape: str) -> Column:
    """Rewrite a value of a known shape as ``yyyy-MM-dd`` text."""
    def s(pos: int, n: int) -> Column:
        return F.substring(col, pos, n)

    if shape in ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss"):
        return F.concat_ws("-", s(1, 4), s(6, 2), s(9, 2))
    if shape in ("dd-MM-yyyy", "dd/MM/yyyy"):
        return F.concat_ws("-", s(7, 4), s(4, 2), s(1, 2))
    if shape == "yyyy/MM/dd":
        return F.concat_ws("-", s(1, 4), s(6, 2), s(9, 2))
    if shape == "dd-MM-yy":
        yy = s(7, 2)
        century = F.when(yy.cast("int") < SHORT_YEAR_PIVOT, F.lit("20")).otherwise(F.lit("19"))
        return F.concat_ws("-", F.concat(century, yy), s(4, 2), s(1, 2))
    raise ValueError(f"unknown date shape {shape}")


def canonical_date_text(col: Column, shapes=DATE_SHAPES) -> Column:
    """``yyyy-MM-dd`` text for a value matching a shape, else NULL."""
    expr = None
    for shape, pattern in shapes:
        branch = _canonical(col, shape)
        expr = (F.when(col.rlike(pattern), branch) if expr is None
                else expr.when(col.rlike(pattern), branch))
    return expr


def parse_mixed_date(col: Column, on_error: str = "null", shapes=DATE_SHAPES) -> Column:
    """Parse a (trimmed) date text by its shape.

    A value of no listed shape is NULL.  A value of a listed shape that is no
    real date (month 13, 31 February) is NULL with ``on_error='null'`` and
    fails the job with ``on_error='raise'``.
    """
    canonical = canonical_date_text(col, shapes)
    parsed = F.try_to_date(canonical, "yyyy-MM-dd")
    if on_error == "null":
        return parsed
    if on_error == "raise":
        return F.when(
            canonical.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("impossible date: "), col)),
        ).otherwise(parsed)
    raise ValueError("on_error must be 'null' or 'raise'")


def date_failure_reason(col: Column, shapes=DATE_SHAPES) -> Column:
    """Why a present date text does not parse: 'no_shape' or 'invalid_date'."""
    canonical = canonical_date_text(col, shapes)
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(canonical.isNull(), F.lit("no_shape"))
        .when(F.try_to_date(canonical, "yyyy-MM-dd").isNull(), F.lit("invalid_date"))
    )
