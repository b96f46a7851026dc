"""Numbered versions of a table, of which old ones can be expired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.scratch import PACKED


class TableVersions:
    """Versions of one table, each in a folder of its own, so that removing one harms no other."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._written: list[int] = []

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def write(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as the next version."""
        version = self._written[-1] + 1 if self._written else 0
        rows.write.parquet(self._path(version), compression=PACKED)
        self._written.append(version)
        return self.read(version)

    def versions(self) -> list[int]:
        """The versions that can be read, oldest first."""
        return list(self._written)

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self._path(version))

    def expire(self, keep: int | None = None) -> list[int]:
        """Remove all but the ``keep`` newest versions that this object wrote; without ``keep``, none."""
        if keep is None:
            return []
        if keep < 1:
            raise ValueError("keep at least one version")
        context, expired = self.spark.sparkContext, self._written[:-keep]
        for version in expired:
            folder = context._jvm.org.apache.hadoop.fs.Path(self._path(version))
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        self._written = self._written[-keep:]
        return expired
