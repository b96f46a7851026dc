"""The static calendar: a daily date spine with its attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import DATE_DIM_COLUMNS

# Default calendar range: start inclusive, end exclusive.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2050, 12, 31)


def _as_date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def calendar_days(start=CALENDAR_START, end=CALENDAR_END) -> int:
    """Number of days of the range (its size bound)."""
    return (_as_date(end) - _as_date(start)).days


def date_spine(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` inclusive to ``end`` exclusive."""
    start = _as_date(start)
    days = max(calendar_days(start, end), 0)
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def week_of_year(date: Column) -> Column:
    """Week counted from 1 January in blocks of seven days: 1 to 53."""
    return (F.floor((F.dayofyear(date) - 1) / 7) + 1).cast("int")


def calendar_attributes(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Day of month, month, year, weekday name, week and quarter of a date column."""
    d = F.col(date_col)
    return df.select(
        d.alias("date"),
        F.dayofmonth(d).alias("day_of_month"),
        F.month(d).alias("month_of_year"),
        F.year(d).alias("year_number"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        week_of_year(d).alias("week_of_year"),
        F.quarter(d).alias("quarter_of_year"),
    )


def date_dim(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Every day of the range with its attributes, plus one all-NULL row."""
    days = calendar_attributes(date_spine(spark, start, end))
    null_row = spark.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in days.schema.fields]
    )
    return days.unionByName(null_row).select(*DATE_DIM_COLUMNS)

