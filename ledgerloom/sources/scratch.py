"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import new_run_dir

#: Codec of stored tables; hashed keys take half the room that they take with Spark's default.
PACKED = "zstd"
#: Removes what a query has shuffled once it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path, compression=PACKED)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back, which cuts its lineage.

    What was shuffled on the way is removed at once, as nothing reads it again.
    """
    return _write(df, new_run_dir(df.sparkSession, name))


class Scratch:
    """Stored tables that only a part of a job needs; leaving the ``with`` block removes them.

    Nothing that is read after the block may depend on them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        self._paths.append(new_run_dir(self._spark, name))
        return _write(df, self._paths[-1])

    def __exit__(self, *_: object) -> None:
        context = self._spark.sparkContext
        for path in self._paths:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
