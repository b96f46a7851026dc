"""A store of versioned Parquet tables with atomic publishing.

Every write goes to a new folder; the table only moves to it once the
write has committed, by appending one entry to the table's commit log (a
single small file written by a Spark job, so it appears whole or not at
all).  A write interrupted half way therefore leaves no visible trace, a
reader never sees a partly written table, and re-running a step simply
writes a new version.  Nothing is ever deleted.

Tables can also be registered in the catalog under a namespace; replacing
a table then repoints its location, so views over it recompute from the new
version without being published again.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ledgerloom.sources.scratch import PACKED

COMMIT_SCHEMA = "table string, path string, seq long, rows long"


class TableStore:
    """Versioned tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Versions this store object has published or looked up; the commit
        # log stays the source of truth for other store objects.
        self._known: dict[str, str] = {}
        # Their columns, which Spark would otherwise look up in a job of its own at each read.
        self._schemas: dict[str, StructType] = {}

    def _commits(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def current_path(self, name: str) -> str | None:
        """Folder of the newest committed version, or None."""
        if name in self._known:
            return self._known[name]
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).json(self._commits(name))
            latest = log.orderBy(F.col("seq").desc()).select("path").first()
        except AnalysisException:
            return None
        if latest is None:
            return None
        self._known[name] = latest["path"]
        return latest["path"]

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame | None:
        path = self.current_path(name)
        return None if path is None else self.open(path)

    def open(self, path: str) -> DataFrame:
        """The rows of one version by its folder."""
        reader = self.spark.read
        return (reader.schema(self._schemas[path]) if path in self._schemas else reader).parquet(path)

    def write(self, name: str, df: DataFrame, before_commit=None) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and publish it.

        ``before_commit(name)`` runs after the data is written and before it
        is published; an exception there leaves the old version current.
        """
        path = self.write_version(name, df)
        if before_commit is not None:
            before_commit(name)
        entry = self.spark.createDataFrame(
            [(name, path, time.time_ns(), None)], COMMIT_SCHEMA
        )
        entry.coalesce(1).write.mode("append").json(self._commits(name))
        self._known[name] = path
        return self.open(path)

    def write_version(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to a new folder of ``name`` without publishing it; the folder."""
        path = f"{self.root}/{name}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path, compression=PACKED)
        self._schemas[path] = df.schema
        return path


def namespace_name(layer: str, prefix: str | None = None) -> str:
    """The catalog namespace of a layer: the layer, or '<prefix>_<layer>'."""
    return layer if not prefix else f"{prefix}_{layer}"


def _catalog_kind(spark: SparkSession, namespace: str, name: str) -> str | None:
    """'VIEW', 'EXTERNAL', 'MANAGED' or None when the name is free."""
    if not spark.catalog.tableExists(f"{namespace}.{name}"):
        return None
    return spark.catalog.getTable(f"{namespace}.{name}").tableType


def register_table(spark: SparkSession, namespace: str, name: str, path: str) -> str:
    """Point catalog table ``namespace.name`` at ``path`` (create or repoint).

    A view of the same name is replaced by the table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    qualified = f"`{namespace}`.`{name}`"
    kind = _catalog_kind(spark, namespace, name)
    if kind == "VIEW":
        spark.sql(f"DROP VIEW {qualified}")
        kind = None
    if kind is None:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    else:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"{namespace}.{name}")
    return f"{namespace}.{name}"


def materialize_table(
    store: TableStore, df: DataFrame, layer: str, name: str, prefix: str | None = None
) -> str:
    """Store ``df`` as ``name`` in its layer's namespace, replacing earlier versions.

    The data is written to a new folder first; only then does the catalog
    table move to it, so readers see the old or the new version, never a
    partial one.
    """
    namespace = namespace_name(layer, prefix)
    store.write(f"{namespace}/{name}", df)
    return register_table(store.spark, namespace, name, store.current_path(f"{namespace}/{name}"))


def materialize_view(spark: SparkSession, namespace: str, name: str, sql: str) -> str:
    """Publish ``sql`` (over catalog tables) as a view recomputed on every read.

    An external table of the same name is unregistered first (its files stay).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    kind = _catalog_kind(spark, namespace, name)
    if kind == "EXTERNAL":
        spark.sql(f"DROP TABLE `{namespace}`.`{name}`")
    elif kind == "MANAGED":
        raise ValueError(f"{namespace}.{name} is a managed table; not replacing it with a view")
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {sql}")
    return f"{namespace}.{name}"
