"""Amounts written as decimal numerals or as English number words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.number_words import WORD_PHRASE_PATTERN, words_to_number

# A plain decimal numeral: optional sign, digits with an optional point,
# optional exponent.  Guards the cast, which would also accept '1d' or '2f'.
NUMERAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_word_phrase(col: Column) -> Column:
    return col.rlike(WORD_PHRASE_PATTERN)


def is_numeral(col: Column) -> Column:
    return col.rlike(NUMERAL_PATTERN)


def parse_amount(col: Column, on_error: str = "null") -> Column:
    """Read a (trimmed) amount as a double.

    Letters, spaces and hyphens only: read as number words (a miss is NULL).
    A plain numeral: its value.  Anything else is NULL with
    ``on_error='null'`` and fails the job with ``on_error='raise'``.
    """
    words = words_to_number(col).cast("double")
    numeral = col.cast("double")
    expr = F.when(is_word_phrase(col), words).when(is_numeral(col), numeral)
    if on_error == "null":
        return expr
    if on_error == "raise":
        return expr.when(
            col.isNotNull(), F.raise_error(F.concat(F.lit("unreadable amount: "), col))
        )
    raise ValueError("on_error must be 'null' or 'raise'")


def amount_failure_reason(col: Column) -> Column:
    """Why a present amount does not read: 'unknown_words' or 'not_a_number'."""
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(is_word_phrase(col), F.when(words_to_number(col).isNull(), F.lit("unknown_words")))
        .when(~is_numeral(col), F.lit("not_a_number"))
    )
