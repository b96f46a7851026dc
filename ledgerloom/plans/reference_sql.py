"""Reference SQL (DuckDB dialect) stating what the jobs return.

These queries restate each job independently and plainly: number words are
resolved by joining a generated table of spellings, duplicates are removed
with ``row_number`` windows.  Tests run them over the same input tables,
registered as views under their names, and compare results with the Spark
jobs.  They are a check, not an execution path.
"""

from __future__ import annotations

from ledgerloom.functions.cleaning import MISSING_MARKERS
from ledgerloom.functions.keys import NULL_KEY_FIELD
from ledgerloom.functions.number_words import SMALL_NUMBER_WORDS, TENS_WORDS

CSV = ["transaction_id", "customer_id", "transaction_date", "product_id", "product_name", "quantity",
       "price", "tax", "customer_first_name", "customer_last_name", "customer_email", "customer_phone",
       "customer_country", "customer_city"]
TEXT = [c for c in CSV if c not in ("customer_id", "quantity")]
CLEANED = ["transaction_date", "product_name", "price", "tax", "customer_first_name", "customer_last_name",
           "customer_email", "customer_phone", "customer_country", "customer_city"]
LANDING = ", ".join(CSV + ["load_timestamp"])

_SMALL = "[" + ", ".join(f"'{w}'" for w in SMALL_NUMBER_WORDS) + "]"
_TENS = "[" + ", ".join(f"'{w}'" for w in ["", ""] + TENS_WORDS) + "]"


def _b100(x: str) -> str:
    return (f"CASE WHEN {x} < 20 THEN {_SMALL}[{x} + 1] WHEN {x} % 10 = 0 THEN {_TENS}[{x} // 10 + 1] "
            f"ELSE {_TENS}[{x} // 10 + 1] || ' ' || {_SMALL}[{x} % 10 + 1] END")


def _b1000(x: str) -> str:
    r = f"({x} % 100)"
    return (f"CASE WHEN {x} < 100 THEN {_b100(x)} ELSE {_SMALL}[{x} // 100 + 1] || ' hundred' || "
            f"CASE WHEN {r} = 0 THEN '' WHEN {r} < 20 THEN ' and ' || {_SMALL}[{r} + 1] "
            f"ELSE ' ' || {_b100(r)} END END")


def _spelled(n: str) -> str:
    th, rest = f"({n} // 1000)", f"({n} % 1000)"
    return (f"CASE WHEN {n} = 0 THEN 'zero' ELSE concat_ws(' ', "
            f"CASE WHEN {th} > 0 THEN ({_b1000(th)}) || ' thousand' END, "
            f"CASE WHEN {rest} > 0 THEN {_b1000(rest)} END) END")


# Every integer 0 to 200,000 with its spelling and the ' and'-free key.
SPELLINGS_CTE = (
    "spellings AS (SELECT n AS num, reading AS num_reading, replace(reading, ' and', '') AS spell_key "
    f"FROM (SELECT n, {_spelled('n')} AS reading FROM range(0, 200001) t(n)))"
)


def _trim(c: str) -> str:
    return f"nullif(trim({c}, ' '), '')"


def _phrase_key(v: str) -> str:
    return f"trim(replace(replace(replace(lower({v}), ' and', ''), '-', ' '), 'minus ', ''), ' ')"


def _is_phrase(v: str) -> str:
    return f"regexp_full_match({v}, '[A-Za-z -]+')"


def _is_numeral(v: str) -> str:
    return rf"regexp_full_match({v}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"


def _canonical_date(d: str) -> str:
    def s(p: int, n: int) -> str:
        return f"substr({d}, {p}, {n})"

    return (
        "CASE "
        f"WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN {s(1,4)}||'-'||{s(6,2)}||'-'||{s(9,2)} "
        f"WHEN regexp_full_match({d}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN {s(7,4)}||'-'||{s(4,2)}||'-'||{s(1,2)} "
        f"WHEN regexp_full_match({d}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN {s(7,4)}||'-'||{s(4,2)}||'-'||{s(1,2)} "
        f"WHEN regexp_full_match({d}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN {s(1,4)}||'-'||{s(6,2)}||'-'||{s(9,2)} "
        f"WHEN regexp_full_match({d}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}') THEN "
        f"(CASE WHEN CAST({s(7,2)} AS INTEGER) < 70 THEN '20' ELSE '19' END)||{s(7,2)}||'-'||{s(4,2)}||'-'||{s(1,2)} "
        f"WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN {s(1,4)}||'-'||{s(6,2)}||'-'||{s(9,2)} END"
    )


def _parse_date(d: str) -> str:
    return f"CAST(try_strptime({_canonical_date(d)}, '%Y-%m-%d') AS DATE)"


def _amount(v: str, alias: str) -> str:
    """Expression reading trimmed text ``v`` via the spellings join ``alias``."""
    return (f"CASE WHEN {_is_phrase(v)} THEN CAST(CASE WHEN lower({v}) LIKE 'minus%' THEN -{alias}.num "
            f"ELSE {alias}.num END AS DOUBLE) WHEN {_is_numeral(v)} THEN CAST({v} AS DOUBLE) END")


def _md5(*fields: str) -> str:
    parts = ", ".join(f"coalesce(CAST({f} AS VARCHAR), '{NULL_KEY_FIELD}')" for f in fields)
    return f"md5(concat_ws('-', {parts}))"


def _null_markers(c: str) -> str:
    markers = ", ".join(f"'{m}'" for m in MISSING_MARKERS)
    return f"CASE WHEN {c} IN ({markers}) THEN NULL ELSE {c} END"


def _feed_nulled(source: str = "txn_feed") -> str:
    cols = []
    for c in CSV:
        if c in TEXT:
            cols.append(f"{_null_markers(c)} AS {c}")
        else:
            cols.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
    return f"SELECT {', '.join(cols)}, source_file, received_at FROM {source}"


def _latest_per_id(nulled: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in CSV)
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id "
            f"ORDER BY received_at DESC, source_file DESC, {order}) AS rn FROM ({nulled}) "
            "WHERE transaction_id IS NOT NULL) WHERE rn = 1")


def _cleaned(landing: str) -> str:
    """Row-level silver cleaning of a landing-shaped relation."""
    trimmed = ", ".join(f"{_trim(c)} AS {c}" for c in CLEANED)
    return (
        f"SELECT transaction_id AS source_id, {trimmed}, quantity AS raw_quantity, load_timestamp "
        f"FROM ({landing})"
    )


def _silver(landing: str, run_ts: str) -> str:
    t = _cleaned(landing)
    return f"""
    SELECT transaction_id, customer_id, product_id, transaction_date, product_name, customer_first_name,
           customer_last_name, customer_email, customer_phone, customer_location_id, customer_country,
           customer_city, quantity, price, tax, TIMESTAMP '{run_ts}' AS load_timestamp
    FROM (
      SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY load_timestamp DESC, source_id DESC) AS rn
      FROM (
        SELECT *, {_md5('customer_first_name', 'customer_last_name', 'customer_email', 'customer_phone',
                        'product_name', 'transaction_date')} AS transaction_id,
               {_md5('customer_first_name', 'customer_last_name', 'customer_email', 'customer_phone')} AS customer_id,
               {_md5('product_name')} AS product_id,
               {_md5('customer_city', 'customer_country')} AS customer_location_id
        FROM (
          SELECT c.source_id, {_parse_date('c.transaction_date')} AS transaction_date, c.product_name,
                 c.customer_first_name, c.customer_last_name, c.customer_email, c.customer_phone,
                 c.customer_country, c.customer_city,
                 CAST(round_even(c.raw_quantity, 0) AS INTEGER) AS quantity,
                 {_amount('c.price', 'sp')} AS price, {_amount('c.tax', 'st')} AS tax, c.load_timestamp
          FROM ({t}) c
          LEFT JOIN spellings sp ON {_is_phrase('c.price')} AND sp.spell_key = {_phrase_key('c.price')}
          LEFT JOIN spellings st ON {_is_phrase('c.tax')} AND st.spell_key = {_phrase_key('c.tax')}
        )
      )
    ) WHERE rn = 1"""


def _revenue(q: str = "quantity", p: str = "price") -> str:
    return (f"CAST(round(sum(CAST({q} AS DECIMAL(10,0)) * CAST(CAST({p} AS VARCHAR) AS DECIMAL(30,4))), 2) "
            "AS DECIMAL(38,2))")


def _calendar() -> str:
    return ("SELECT CAST(d AS DATE) AS date, year(d) AS year_number, month(d) AS month_of_year, "
            "quarter(d) AS quarter_of_year FROM range(DATE '2020-01-01', DATE '2050-12-31', INTERVAL 1 DAY) t(d)")


def _monthly(fact: str) -> str:
    return (f"SELECT c.year_number AS year, c.month_of_year AS month, c.quarter_of_year AS quarter, "
            f"{_revenue('f.quantity', 'f.price')} AS monthly_revenue FROM ({fact}) f "
            f"JOIN ({_calendar()}) c ON f.transaction_date = c.date GROUP BY 1, 2, 3")


SILVER_FROM_LANDING = f"WITH {SPELLINGS_CTE} {_silver('SELECT * FROM landing_txn', '2025-01-01 00:00:00')}"

RAW_AS_LANDING = (
    f"SELECT {', '.join(CSV)}, received_at AS load_timestamp FROM ({_latest_per_id(_feed_nulled())})"
)

MONTHLY_REVENUE_FROM_RAW = (
    f"WITH {SPELLINGS_CTE} {_monthly(_silver(RAW_AS_LANDING, '2025-01-01 00:00:00'))}"
)

AGG_SALES_MONTHLY = f"WITH {SPELLINGS_CTE} {_monthly(_silver('SELECT * FROM landing_txn', '2025-01-01 00:00:00'))}"

AGG_SALES_CUSTOMER = (
    f"WITH {SPELLINGS_CTE} SELECT customer_id, {_revenue()} AS revenue "
    f"FROM ({_silver('SELECT * FROM landing_txn', '2025-01-01 00:00:00')}) GROUP BY customer_id"
)

AGG_SALES_COUNTRY = (
    f"WITH {SPELLINGS_CTE} SELECT customer_country AS country, {_revenue()} AS monthly_revenue "
    f"FROM ({_silver('SELECT * FROM landing_txn', '2025-01-01 00:00:00')}) GROUP BY customer_country"
)

ROUNDED_REVENUE_BY_PRODUCT = (
    f"WITH {SPELLINGS_CTE} SELECT product_id, {_revenue()} AS revenue "
    f"FROM ({_silver('SELECT * FROM landing_txn', '2025-01-01 00:00:00')}) GROUP BY product_id"
)

PARSED_DATES = (
    "SELECT transaction_id, transaction_date AS raw_date, "
    f"{_parse_date(_trim('transaction_date'))} AS parsed_date FROM landing_txn"
)

PARSED_AMOUNTS = (
    f"WITH {SPELLINGS_CTE}, t AS (SELECT transaction_id, {_trim('price')} AS price, {_trim('tax')} AS tax "
    f"FROM landing_txn) SELECT t.transaction_id, {_amount('t.price', 'sp')} AS price, "
    f"{_amount('t.tax', 'st')} AS tax FROM t "
    f"LEFT JOIN spellings sp ON {_is_phrase('t.price')} AND sp.spell_key = {_phrase_key('t.price')} "
    f"LEFT JOIN spellings st ON {_is_phrase('t.tax')} AND st.spell_key = {_phrase_key('t.tax')}"
)

RESOLVED_PHRASES = (
    f"WITH {SPELLINGS_CTE}, v AS (SELECT DISTINCT value FROM (SELECT {_trim('price')} AS value FROM landing_txn "
    f"UNION ALL SELECT {_trim('tax')} FROM landing_txn) WHERE value IS NOT NULL AND {_is_phrase('value')}) "
    "SELECT v.value AS phrase, CASE WHEN lower(v.value) LIKE 'minus%' THEN -s.num ELSE s.num END AS number "
    f"FROM v LEFT JOIN spellings s ON s.spell_key = {_phrase_key('v.value')}"
)

READINGS_WITH_USES = (
    f"WITH {SPELLINGS_CTE}, v AS (SELECT value FROM (SELECT {_trim('price')} AS value FROM landing_txn "
    f"UNION ALL SELECT {_trim('tax')} FROM landing_txn) WHERE value IS NOT NULL AND {_is_phrase('value')}), "
    f"u AS (SELECT s.num, count(*) AS uses FROM v JOIN spellings s ON s.spell_key = {_phrase_key('v.value')} "
    "GROUP BY s.num) SELECT s.num, s.num_reading, coalesce(u.uses, 0) AS uses FROM spellings s "
    "LEFT JOIN u ON s.num = u.num"
)

TRIMMED_TEXT = (
    f"SELECT transaction_id, {', '.join(f'{_trim(c)} AS {c}' for c in CLEANED)} FROM landing_txn"
)

ROUNDED_QUANTITY = (
    "SELECT transaction_id, quantity AS raw_quantity, CAST(round_even(quantity, 0) AS INTEGER) AS quantity "
    "FROM landing_txn"
)

FEED_WITHOUT_MARKERS = _feed_nulled()

LATEST_FEED_ROW_PER_ID = _latest_per_id(_feed_nulled())

_REJECT = (
    "CASE WHEN transaction_id IS NULL THEN 'null_key' "
    + " ".join(
        f"WHEN length({c}) > {20 if c in ('transaction_id', 'transaction_date', 'product_id', 'price', 'tax') else 100} "
        f"THEN 'too_long:{c}'" for c in TEXT)
    + " END"
)

JUDGED_FEED = f"SELECT *, {_REJECT} AS reject_reason FROM ({_feed_nulled()})"

_ACCEPTED_LATEST = (
    f"SELECT {', '.join(CSV)}, received_at AS load_timestamp FROM "
    f"({_latest_per_id(f'SELECT * EXCLUDE (reject_reason) FROM ({JUDGED_FEED}) WHERE reject_reason IS NULL')})"
)

LANDING_AFTER_FEED = (
    f"SELECT {LANDING} FROM landing_txn WHERE transaction_id NOT IN "
    f"(SELECT transaction_id FROM ({_ACCEPTED_LATEST})) UNION ALL SELECT * FROM ({_ACCEPTED_LATEST})"
)

LANDING_AFTER_ONE_BATCH = (
    f"SELECT {LANDING} FROM landing_txn WHERE transaction_id NOT IN "
    f"(SELECT transaction_id FROM ({_ACCEPTED_LATEST})) UNION ALL "
    f"SELECT * EXCLUDE (load_timestamp), TIMESTAMP '2025-07-01 00:00:00' AS load_timestamp FROM ({_ACCEPTED_LATEST})"
)

_DELTA = f"SELECT {', '.join(CSV)}, received_at AS load_timestamp FROM ({LATEST_FEED_ROW_PER_ID})"

LANDING_MERGED_WITH_LATEST_FEED = (
    f"SELECT {LANDING} FROM landing_txn WHERE transaction_id NOT IN (SELECT transaction_id FROM ({_DELTA})) "
    f"UNION ALL SELECT * FROM ({_DELTA})"
)

FILE_AUDIT = f"""
WITH j AS ({JUDGED_FEED}),
f AS (SELECT source_file, max(received_at) AS received_at, count(*) AS rows,
             count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
             count(*) FILTER (WHERE reject_reason = 'null_key') AS null_key FROM j GROUP BY 1),
a AS (SELECT source_file, count(*) AS accepted_rows, count(DISTINCT transaction_id) AS accepted_ids,
             count(DISTINCT transaction_id) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM landing_txn))
               AS known_ids
      FROM j WHERE reject_reason IS NULL GROUP BY 1)
SELECT f.source_file, f.received_at, f.rows, f.rejected, f.null_key, coalesce(a.accepted_ids, 0) AS accepted_ids,
       coalesce(a.accepted_rows, 0) - coalesce(a.accepted_ids, 0) AS repeated_rows,
       coalesce(a.known_ids, 0) AS known_ids, coalesce(a.accepted_ids, 0) - coalesce(a.known_ids, 0) AS new_ids
FROM f LEFT JOIN a USING (source_file)"""

NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM landing_txn"
    for c in CSV + ["load_timestamp"]
)

REPEATED_VALUE_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT count(*) FROM (SELECT {c} FROM landing_txn WHERE {c} IS NOT NULL "
    f"GROUP BY {c} HAVING count(*) > 1)) AS failures"
    for c in CSV + ["load_timestamp"]
)

SALES_PER_CALENDAR_DAY = (
    f"WITH {SPELLINGS_CTE}, s AS ({_silver('SELECT * FROM landing_txn', '2025-01-01 00:00:00')}) "
    "SELECT CAST(d AS DATE) AS date, (SELECT count(*) FROM s WHERE s.transaction_date = CAST(d AS DATE)) AS sales "
    "FROM range(DATE '2020-01-01', DATE '2050-12-31', INTERVAL 1 DAY) t(d)"
)

CALENDAR_OF_SALE_DATES = (
    f"WITH {SPELLINGS_CTE}, s AS ({_silver('SELECT * FROM landing_txn', '2025-01-01 00:00:00')}) "
    "SELECT DISTINCT transaction_date AS date, day(transaction_date) AS day_of_month, "
    "month(transaction_date) AS month_of_year, year(transaction_date) AS year_number, "
    "strftime(transaction_date, '%A') AS day_of_week, (dayofyear(transaction_date) - 1) // 7 + 1 AS week_of_year, "
    "quarter(transaction_date) AS quarter_of_year FROM s WHERE transaction_date IS NOT NULL"
)

CALENDAR_WITH_NULL_ROW = (
    "SELECT CAST(d AS DATE) AS date, day(d) AS day_of_month, month(d) AS month_of_year, year(d) AS year_number, "
    "strftime(d, '%A') AS day_of_week, (dayofyear(d) - 1) // 7 + 1 AS week_of_year, quarter(d) AS quarter_of_year "
    "FROM range(DATE '2020-01-01', DATE '2050-12-31', INTERVAL 1 DAY) t(d) "
    "UNION ALL SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL"
)

HASHED_KEYS = (
    f"SELECT source_id, {_md5('customer_first_name', 'customer_last_name', 'customer_email', 'customer_phone', 'product_name', 'd')} AS transaction_id, "
    f"{_md5('customer_first_name', 'customer_last_name', 'customer_email', 'customer_phone')} AS customer_id, "
    f"{_md5('product_name')} AS product_id, {_md5('customer_city', 'customer_country')} AS customer_location_id "
    f"FROM (SELECT *, {_parse_date('transaction_date')} AS d FROM ({_cleaned('SELECT * FROM landing_txn')}))"
)

QUARANTINED_ROWS = f"SELECT {LANDING} FROM landing_txn WHERE quantity IS NULL"
LANDING_AS_BRONZE = f"SELECT {LANDING} FROM landing_txn"
NEWEST_LANDING_STAMP = "SELECT max(load_timestamp) AS mark FROM landing_txn"
ROWS_AFTER_MARK = f"SELECT {LANDING} FROM landing_txn WHERE load_timestamp > TIMESTAMP '2024-12-01 00:00:00'"
RESTAMPED_LANDING = (
    f"SELECT {', '.join(CSV)}, TIMESTAMP '2025-07-01 00:00:00' AS load_timestamp FROM landing_txn"
)
FACT_FROM_SILVER = (
    f"WITH {SPELLINGS_CTE} SELECT transaction_id, customer_id, product_id, customer_location_id, "
    f"transaction_date, quantity, price, tax, load_timestamp "
    f"FROM ({_silver('SELECT * FROM landing_txn', '2025-01-01 00:00:00')})"
)
CUSTOMERS_FROM_SILVER = (
    f"WITH {SPELLINGS_CTE} SELECT DISTINCT customer_id AS id, customer_first_name AS first_name, "
    "customer_last_name AS last_name, customer_email AS email, customer_phone AS phone, load_timestamp "
    f"FROM ({_silver('SELECT * FROM landing_txn', '2025-01-01 00:00:00')})"
)
PRODUCTS_FROM_SILVER = (
    f"WITH {SPELLINGS_CTE} SELECT DISTINCT product_id AS id, product_name AS name, load_timestamp "
    f"FROM ({_silver('SELECT * FROM landing_txn', '2025-01-01 00:00:00')})"
)
LOCATIONS_FROM_SILVER = (
    f"WITH {SPELLINGS_CTE} SELECT DISTINCT customer_location_id AS id, customer_city AS city, "
    "customer_country AS country, load_timestamp "
    f"FROM ({_silver('SELECT * FROM landing_txn', '2025-01-01 00:00:00')})"
)
SILVER_AFTER_FEED = (
    f"WITH {SPELLINGS_CTE} {_silver(LANDING_AFTER_FEED, '2025-07-01 00:00:00')}"
)


_SILVER2 = _silver(LANDING_AFTER_FEED, "2025-07-01 00:00:00")

MARTS_AFTER_FEED = (
    f"WITH {SPELLINGS_CTE}, s AS ({_SILVER2}), m AS ({_monthly('SELECT * FROM s')}) "
    "SELECT 'monthly' AS mart, year, month, quarter, NULL::VARCHAR AS customer_id, NULL::VARCHAR AS country, "
    "monthly_revenue AS revenue FROM m UNION ALL "
    f"SELECT 'customer', NULL, NULL, NULL, customer_id, NULL, {_revenue()} FROM s GROUP BY customer_id UNION ALL "
    f"SELECT 'country', NULL, NULL, NULL, NULL, customer_country, {_revenue()} FROM s GROUP BY customer_country"
)

REJECTS_BY_FILE_AND_REASON = (
    "SELECT source_file, reject_reason, max(received_at) AS received_at, count(*) AS rows "
    f"FROM ({JUDGED_FEED}) WHERE reject_reason IS NOT NULL GROUP BY 1, 2"
)

_S1 = _silver("SELECT * FROM landing_txn", "2025-01-01 00:00:00")

SPELLED_QUANTITIES = (
    "SELECT transaction_id, quantity, CASE WHEN quantity IS NULL THEN NULL ELSE "
    "(CASE WHEN c < 0 THEN 'minus ' ELSE '' END) || "
    f"({_spelled('CAST(trunc(abs(c)) AS BIGINT)')}) END AS reading "
    "FROM (SELECT transaction_id, quantity, round(CAST(quantity AS DECIMAL(38,10)), 2) AS c FROM landing_txn)"
)

KEY_COLLISIONS = f"""
WITH k AS (
  SELECT source_id, load_timestamp,
         {_md5('customer_first_name', 'customer_last_name', 'customer_email', 'customer_phone', 'product_name', 'd')}
           AS transaction_id
  FROM (SELECT *, {_parse_date('transaction_date')} AS d FROM ({_cleaned('SELECT * FROM landing_txn')}))),
r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY load_timestamp DESC, source_id DESC) AS rn
      FROM k)
SELECT transaction_id, count(*) AS rows, list_sort(list(source_id)) AS source_ids,
       max(CASE WHEN rn = 1 THEN source_id END) AS kept_id
FROM r GROUP BY transaction_id HAVING count(*) > 1"""


def _failure(col: str) -> str:
    v = _trim(col)
    if col == "transaction_date":
        reason = (f"CASE WHEN {_canonical_date(v)} IS NULL THEN 'no_shape' "
                  f"WHEN {_parse_date(v)} IS NULL THEN 'invalid_date' END")
        return (f"SELECT transaction_id AS source_id, '{col}' AS column_name, {col} AS raw_value, {reason} AS reason "
                f"FROM landing_txn WHERE {v} IS NOT NULL")
    reason = (f"CASE WHEN {_is_phrase(v)} THEN CASE WHEN s.num IS NULL THEN 'unknown_words' END "
              f"WHEN NOT {_is_numeral(v)} THEN 'not_a_number' END")
    return (f"SELECT l.transaction_id AS source_id, '{col}' AS column_name, l.{col} AS raw_value, {reason} AS reason "
            f"FROM landing_txn l LEFT JOIN spellings s ON {_is_phrase(v.replace(col, 'l.' + col))} "
            f"AND s.spell_key = {_phrase_key(v.replace(col, 'l.' + col))} WHERE {v.replace(col, 'l.' + col)} IS NOT NULL")


PARSE_FAILURES = (
    f"WITH {SPELLINGS_CTE}, f AS ({_failure('transaction_date')} UNION ALL {_failure('price')} "
    f"UNION ALL {_failure('tax')}) SELECT * FROM f WHERE reason IS NOT NULL"
)

ORPHAN_COUNTS = f"""
WITH {SPELLINGS_CTE}, s AS ({_S1})
SELECT 'customer_id' AS column_name, 'customer_dim' AS parent_model, 'id' AS parent_column,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM s)) AS failures
FROM s
UNION ALL SELECT 'product_id', 'product_dim', 'id',
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM s)) FROM s
UNION ALL SELECT 'customer_location_id', 'location_dim', 'id',
       count(*) FILTER (WHERE customer_location_id IS NOT NULL
                        AND customer_location_id NOT IN (SELECT customer_location_id FROM s)) FROM s
UNION ALL SELECT 'transaction_date', 'date_dim', 'date',
       count(*) FILTER (WHERE transaction_date IS NOT NULL
                        AND (transaction_date < DATE '2020-01-01' OR transaction_date >= DATE '2050-12-31')) FROM s"""

_FACT = ("transaction_id, customer_id, product_id, customer_location_id, transaction_date, quantity, price, tax, "
         "load_timestamp")

FACT_WITH_CALENDAR = (
    f"WITH {SPELLINGS_CTE} SELECT {_FACT}, year(transaction_date) AS year_number, "
    "month(transaction_date) AS month_of_year, quarter(transaction_date) AS quarter_of_year "
    f"FROM ({_S1}) WHERE transaction_date >= DATE '2020-01-01' AND transaction_date < DATE '2050-12-31'"
)

FACT_WITH_CUSTOMER = (
    f"WITH {SPELLINGS_CTE} SELECT transaction_id, customer_id, quantity, price, customer_first_name AS first_name, "
    f"customer_last_name AS last_name, customer_email AS email, customer_phone AS phone FROM ({_S1})"
)

FACT_WITH_LOCATION = (
    f"WITH {SPELLINGS_CTE} SELECT transaction_id, customer_location_id, quantity, price, customer_city AS city, "
    f"customer_country AS country FROM ({_S1})"
)

QUARANTINE_AFTER_TWO_RUNS = (
    f"WITH r2 AS (SELECT * FROM ({LANDING_AFTER_FEED}) WHERE quantity IS NULL) "
    f"SELECT * FROM r2 UNION ALL SELECT {LANDING} FROM landing_txn "
    "WHERE quantity IS NULL AND transaction_id NOT IN (SELECT transaction_id FROM r2)"
)

_DELTA_SILVER = _silver(
    f"SELECT * FROM ({LANDING_AFTER_FEED}) WHERE load_timestamp > TIMESTAMP '2025-01-01 00:00:00'",
    "2025-07-01 00:00:00",
)

SILVER_AFTER_TWO_RUNS = (
    f"WITH {SPELLINGS_CTE}, s1 AS ({_S1}), d AS ({_DELTA_SILVER}) "
    "SELECT * FROM s1 WHERE transaction_id NOT IN (SELECT transaction_id FROM d) UNION ALL SELECT * FROM d"
)

FACT_AFTER_TWO_RUNS = f"SELECT {_FACT} FROM ({SILVER_AFTER_TWO_RUNS})"


def oracle_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "monthly_revenue_from_raw": MONTHLY_REVENUE_FROM_RAW,
        "silver_transactions": SILVER_FROM_LANDING,
        "agg_sales_monthly": AGG_SALES_MONTHLY,
        "agg_sales_customer": AGG_SALES_CUSTOMER,
        "agg_sales_country": AGG_SALES_COUNTRY,
        "rounded_revenue": ROUNDED_REVENUE_BY_PRODUCT,
        "parse_mixed_dates": PARSED_DATES,
        "parse_amounts": PARSED_AMOUNTS,
        "words_to_numbers": RESOLVED_PHRASES,
        "number_readings": READINGS_WITH_USES,
        "blank_to_null": TRIMMED_TEXT,
        "quantity_to_int": ROUNDED_QUANTITY,
        "missing_to_null": FEED_WITHOUT_MARKERS,
        "resolve_duplicate_keys": LATEST_FEED_ROW_PER_ID,
        "conform_landing": JUDGED_FEED,
        "load_feed_to_landing": LANDING_AFTER_FEED,
        "resume_landing_load": LANDING_AFTER_FEED,
        "landing_upsert": LANDING_AFTER_ONE_BATCH,
        "incremental_merge": LANDING_MERGED_WITH_LATEST_FEED,
        "file_load_audit": FILE_AUDIT,
        "feed_rejects": REJECTS_BY_FILE_AND_REASON,
        "publish_marts": MARTS_AFTER_FEED,
        "spell_numbers": SPELLED_QUANTITIES,
        "silver_key_collisions": KEY_COLLISIONS,
        "parse_failures": PARSE_FAILURES,
        "check_relationships": ORPHAN_COUNTS,
        "fact_date_join": FACT_WITH_CALENDAR,
        "fact_customer_join": FACT_WITH_CUSTOMER,
        "fact_location_join": FACT_WITH_LOCATION,
        "quarantine_refresh": QUARANTINE_AFTER_TWO_RUNS,
        "build_silver_incremental": SILVER_AFTER_TWO_RUNS,
        "build_gold_incremental": FACT_AFTER_TWO_RUNS,
        "materialize_view": AGG_SALES_COUNTRY,
        "check_not_null": NULL_COUNTS,
        "check_unique": REPEATED_VALUE_COUNTS,
        "date_spine": SALES_PER_CALENDAR_DAY,
        "calendar_attributes": CALENDAR_OF_SALE_DATES,
        "date_dim": CALENDAR_WITH_NULL_ROW,
        "surrogate_keys": HASHED_KEYS,
        "missing_quantity": QUARANTINED_ROWS,
        "bronze_transactions": LANDING_AS_BRONZE,
        "high_water_mark": NEWEST_LANDING_STAMP,
        "incremental_filter": ROWS_AFTER_MARK,
        "load_stamp": RESTAMPED_LANDING,
        "transaction_fct": FACT_FROM_SILVER,
        "customer_dim": CUSTOMERS_FROM_SILVER,
        "product_dim": PRODUCTS_FROM_SILVER,
        "location_dim": LOCATIONS_FROM_SILVER,
        "materialize_table": FACT_FROM_SILVER,
        "full_refresh_silver": SILVER_AFTER_FEED,
    }
