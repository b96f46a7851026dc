"""Every version of every sale with the period in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.dedup import keep_latest_of_few
from ledgerloom.operators.key_filters import by_repeated_key
from ledgerloom.schemas import CSV_COLUMNS


def sale_history(landing: DataFrame, accepted: DataFrame) -> DataFrame:
    """Versions of all sales: landing's columns without its stamp, ``valid_from`` and ``valid_to``.

    ``landing`` holds the first versions, valid from their stamp; ``accepted`` the loadable feed
    rows, of which the latest file counts among those that arrive at once.  A sale sent
    again unchanged starts no version; the newest version has no ``valid_to``.
    """
    delivered = keep_latest_of_few(accepted, ["transaction_id", "received_at"], ["source_file", *CSV_COLUMNS])
    first = landing.select(*CSV_COLUMNS, F.col("load_timestamp").alias("valid_from"), F.lit(0).alias("step"))
    rows = first.unionByName(delivered.select(*CSV_COLUMNS, F.col("received_at").alias("valid_from"), F.lit(1).alias("step")))
    # A sale of one version has no row before or after it, so it need not move.
    single, rows = by_repeated_key(rows, ["transaction_id"])
    life = Window.partitionBy("transaction_id").orderBy("step", "valid_from")
    values = F.struct(*(c for c in CSV_COLUMNS if c != "transaction_id"))
    # Only an id's first row has no row before it; a row of NULLs is a version like others.
    changed = rows.withColumn("same", F.lag(values).over(life).eqNullSafe(values)).where("not same").drop("same")
    versions = changed.withColumn("valid_to", F.lead("valid_from").over(life))
    return versions.unionByName(single.withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))).drop("step")
