"""Stable hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL field inside a hashed key.
NULL_KEY_FIELD = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"

# Fields of each key, in hashing order.
KEY_FIELDS = {
    "transaction_id": [
        "customer_first_name",
        "customer_last_name",
        "customer_email",
        "customer_phone",
        "product_name",
        "transaction_date",
    ],
    "customer_id": [
        "customer_first_name",
        "customer_last_name",
        "customer_email",
        "customer_phone",
    ],
    "product_id": ["product_name"],
    "customer_location_id": ["customer_city", "customer_country"],
}


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '-', NULL as a sentinel.

    Dates hash as ``yyyy-MM-dd``.  The separator is not escaped, so
    ('a-b', 'c') and ('a', 'b-c') collide; the uniqueness check reports it.
    """
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_KEY_FIELD)) for c in cols]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))
