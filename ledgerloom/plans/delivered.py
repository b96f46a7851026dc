"""Loading delivered CSV files into the landing table, end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import is_numeral
from ledgerloom.functions.cleaning import MISSING_MARKERS, null_markers
from ledgerloom.operators.conform import reject_reason
from ledgerloom.operators.landing import apply_files_by_column
from ledgerloom.schemas import CSV_COLUMNS, LANDING_COLUMNS, NUMERIC_RAW_COLUMNS
from ledgerloom.sources.csv_files import header_flags, parse_delivered_files, problem_report
from ledgerloom.sources.tables import TableStore


def ingest_csv_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(records: file_name, line_no and the 14 text columns; per-file problem report)."""
    parsed = parse_delivered_files(spark, path)
    records = parsed.where(F.col("kind") == "record").select("file_name", "line_no", *CSV_COLUMNS)
    return records, problem_report(parsed)


def typed_records(parsed: DataFrame) -> DataFrame:
    """Records with markers NULLed, ids and quantities as doubles, and a reject reason.

    A numeric field that is neither a marker, empty, nor a plain numeral
    rejects its row as 'bad_number'; then the landing schema checks apply.
    """
    records = parsed.where(F.col("kind") == "record")
    exprs = []
    bad = None
    for c in CSV_COLUMNS:
        text = null_markers(F.col(c), MISSING_MARKERS)
        if c in NUMERIC_RAW_COLUMNS:
            bad_c = text.isNotNull() & ~is_numeral(text)
            bad = bad_c if bad is None else (bad | bad_c)
            exprs.append(F.when(~bad_c, text.cast("double")).alias(c))
        else:
            exprs.append(text.alias(c))
    typed = records.select("file_name", "line_no", *exprs, *header_flags(records), bad.alias("bad_number"))
    reason = F.when(F.col("bad_number"), F.lit("bad_number")).otherwise(reject_reason(typed))
    return typed.withColumn("reject_reason", reason).drop("bad_number")


def load_csv_files(
    spark: SparkSession,
    path: str,
    arrivals: DataFrame,
    landing: DataFrame,
    store: TableStore,
) -> DataFrame:
    """Parse, validate and upsert delivered files into landing, stamped per file.

    ``arrivals`` maps ``file_name`` to ``received_at``.  Files are applied
    in arrival order (computed in one keyed pass); a column a file's header
    lacks keeps existing values.  Malformed and empty records and rejected
    rows are stored aside with their reasons.
    """
    parsed = store.write("delivered_records", parse_delivered_files(spark, path))
    store.write(
        "malformed_records",
        parsed.where(F.col("kind") != "record").select("file_name", "line_no", "kind", "fields"),
    )
    judged = typed_records(parsed).join(arrivals, "file_name", "left")
    store.write("landing_rejects", judged.where(F.col("reject_reason").isNotNull()).drop(
        *[f"has_{c}" for c in CSV_COLUMNS]))
    accepted = judged.where(F.col("reject_reason").isNull())
    merged = apply_files_by_column(landing.select(*LANDING_COLUMNS), accepted, file_column="file_name")
    return store.write("landing_txn", merged)
