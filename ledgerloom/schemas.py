"""Column lists and explicit schemas of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 columns of a delivered CSV file, in their usual order.
CSV_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "product_id",
    "product_name",
    "quantity",
    "price",
    "tax",
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_phone",
    "customer_country",
    "customer_city",
]

# Raw columns typed as doubles by the feed; every other raw column is text.
NUMERIC_RAW_COLUMNS = ["customer_id", "quantity"]
TEXT_RAW_COLUMNS = [c for c in CSV_COLUMNS if c not in NUMERIC_RAW_COLUMNS]

LANDING_COLUMNS = CSV_COLUMNS + ["load_timestamp"]
FEED_COLUMNS = CSV_COLUMNS + ["source_file", "received_at"]

# The ten text columns that silver trims (raw ids other than the
# transaction id are dropped by silver and so are not cleaned).
CLEANED_TEXT_COLUMNS = [
    "transaction_date",
    "product_name",
    "price",
    "tax",
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_phone",
    "customer_country",
    "customer_city",
]

# Landing column length limits (characters); every other text column
# holds at most DEFAULT_TEXT_LIMIT.
SHORT_TEXT_LIMIT = 20
SHORT_TEXT_COLUMNS = ["transaction_id", "transaction_date", "product_id", "price", "tax"]
DEFAULT_TEXT_LIMIT = 100


def landing_limits() -> dict[str, int]:
    """Maximum length of every text column of the landing table."""
    return {
        c: (SHORT_TEXT_LIMIT if c in SHORT_TEXT_COLUMNS else DEFAULT_TEXT_LIMIT)
        for c in TEXT_RAW_COLUMNS
    }


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _raw_fields() -> list[tuple[str, T.DataType]]:
    return [
        (c, T.DoubleType() if c in NUMERIC_RAW_COLUMNS else T.StringType())
        for c in CSV_COLUMNS
    ]


LANDING_SCHEMA = _struct(_raw_fields() + [("load_timestamp", T.TimestampNTZType())])
FEED_SCHEMA = _struct(
    _raw_fields() + [("source_file", T.StringType()), ("received_at", T.TimestampNTZType())]
)
CSV_TEXT_SCHEMA = _struct([(c, T.StringType()) for c in CSV_COLUMNS])

SILVER_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "transaction_date",
    "product_name",
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_phone",
    "customer_location_id",
    "customer_country",
    "customer_city",
    "quantity",
    "price",
    "tax",
    "load_timestamp",
]

FACT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "customer_location_id",
    "transaction_date",
    "quantity",
    "price",
    "tax",
    "load_timestamp",
]

DATE_DIM_COLUMNS = [
    "date",
    "day_of_month",
    "month_of_year",
    "year_number",
    "day_of_week",
    "week_of_year",
    "quarter_of_year",
]
