"""Upserting delivered rows into the landing table.

Applying files one by one in arrival order gives, for every id, the values
of the last file that carried the id (column by column, NULLs included) and
that file's arrival time as the stamp.  That result is computed here in a
single keyed aggregation over all files instead of a loop over files, so
the work is one shuffle whatever the number of files.

What a merge changes is stored before it is merged: it is computed once, and its size
is known when Spark chooses how to join it with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.dedup import keep_latest, latest_feed_version
from ledgerloom.operators.incremental import incremental_merge, ts_literal
from ledgerloom.schemas import CSV_COLUMNS, LANDING_COLUMNS
from ledgerloom.sources.scratch import stored


def landing_upsert(
    target: DataFrame,
    batch: DataFrame,
    run_ts,
    key: str = "transaction_id",
    present_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert one batch (one row per key) stamped ``run_ts``.

    Matched ids take the batch value of every column the batch carries, NULL
    included; columns the batch lacks keep their old values (NULL for new
    ids).  Ids only in the target keep their row and stamp.  Nothing is
    deleted.
    """
    non_key = [c for c in target.columns if c not in (key, "load_timestamp")]
    present = [c for c in (present_columns or batch.columns) if c in non_key]
    delta = batch.select(key, *present).withColumn("load_timestamp", ts_literal(run_ts))
    absent = [c for c in non_key if c not in present]
    if absent:
        delta = delta.join(target.select(key, *absent), key, "left")
    return incremental_merge(target, stored(delta.select(*target.columns), "landing-delta"), [key])


def apply_feed_files(landing: DataFrame, accepted: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Landing after applying every file of ``accepted`` in arrival order.

    ``accepted`` holds loadable feed rows (markers already NULL) with
    ``source_file`` and ``received_at``; all CSV columns are present in
    every file.  Each id takes its latest delivered version, stamped with
    that file's ``received_at``.
    """
    latest = latest_feed_version(accepted)
    delta = latest.withColumn("load_timestamp", F.col("received_at")).select(*landing.columns)
    return incremental_merge(landing, stored(delta, "landing-delta"), [key])


def apply_files_by_column(
    landing: DataFrame,
    accepted: DataFrame,
    key: str = "transaction_id",
    file_column: str = "file_name",
) -> DataFrame:
    """Like ``apply_feed_files`` for files whose headers may lack columns.

    ``accepted`` carries, per CSV column ``c``, a boolean ``has_<c>`` telling
    whether the row's file has that column.  A column a file lacks leaves
    the stored value unchanged and is NULL for ids the file inserts.
    """
    non_key = [c for c in CSV_COLUMNS if c != key]
    # Rows sharing an id within one file collapse first (greatest row wins),
    # so across files each column only needs ordering by arrival and name.
    per_file = keep_latest(accepted, [key, file_column], ["received_at"] + CSV_COLUMNS)
    order = F.struct(F.col("received_at"), F.col(file_column))
    aggs = [F.max("received_at").alias("load_timestamp")]
    for c in non_key:
        aggs.append(F.max_by(F.col(c), F.when(F.col(f"has_{c}"), order)).alias(c))
        aggs.append(F.max(F.col(f"has_{c}").cast("int")).alias(f"any_{c}"))
    per_id = per_file.groupBy(key).agg(*aggs)
    old = landing.select(key, *[F.col(c).alias(f"old_{c}") for c in non_key])
    joined = per_id.join(old, key, "left")
    delta = joined.select(
        key,
        *[
            F.when(F.col(f"any_{c}") == 1, F.col(c)).otherwise(F.col(f"old_{c}")).alias(c)
            for c in non_key
        ],
        "load_timestamp",
    )
    return incremental_merge(landing, stored(delta.select(*landing.columns), "landing-delta"), [key])


def version_order() -> list:
    """Order of landing row versions: any feed version beats an initial landing
    row, then the later arrival, then the later file name."""
    return [F.col("version_file").isNotNull(), "load_timestamp", "version_file"]


def versioned_landing(rows: DataFrame) -> DataFrame:
    """Landing rows as versions that no file wrote (``version_file`` NULL)."""
    return rows.select(*LANDING_COLUMNS, F.lit(None).cast("string").alias("version_file"))


def feed_versions(feed_rows: DataFrame) -> DataFrame:
    """Feed rows as landing versions stamped with their file's arrival."""
    return feed_rows.select(
        *CSV_COLUMNS,
        F.col("received_at").alias("load_timestamp"),
        F.col("source_file").alias("version_file"),
    )


def without_version(state: DataFrame) -> DataFrame:
    return state.select(*LANDING_COLUMNS)
