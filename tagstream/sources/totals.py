"""Hashtag totals that grow load by load and are folded into one row per tag.

A load is a folder of ``tag, count`` rows. Compacting writes a new version of the table: the
old rows plus all loads that it does not hold yet. Beside the rows it records the names of
the loads they hold, and one catalog update switches readers to both. So totals stay right
whenever a load is written again, before or after it was compacted, and a reader sees the
old version or the new one, never a mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions import tag_pieces

TOTALS_DDL = "tag STRING, count BIGINT"


def write_totals_loads(posts: DataFrame, path: str, load: Column) -> None:
    """Write the tag counts of each load to its own partition of ``path``, replacing only
    the partitions of the loads present in ``posts``. ``load`` names the load of a post:
    loads under new names add up, and one that is repeated changes nothing."""
    by_load = posts.select(
        load.alias("load"),
        F.explode(tag_pieces(F.col("hashtags"))).alias("tag"),
    )
    counts = by_load.groupBy("load", "tag").agg(F.count(F.lit(1)).alias("count"))
    counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(path)


def read_totals_loads(spark: SparkSession, path: str) -> DataFrame:
    """The totals over all loads under ``path``: one row per tag."""
    totals = spark.read.schema("tag STRING, count BIGINT, load STRING").parquet(path)
    return _summed(totals)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("tag").agg(F.sum("count").cast("long").alias("count"))


class TotalsTable:
    """The table ``name``, its versions under ``base``, and the loads under ``loads``.

    ``pattern`` says which folders under ``loads`` are loads. ``start`` holds counts from
    before the first load; they enter with the first compaction."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        base: str,
        loads: str,
        pattern: str = "load=*",
        start: DataFrame | None = None,
    ):
        self.spark, self.name, self.base = spark, name, base.rstrip("/")
        self.loads, self.pattern, self.start = loads.rstrip("/"), pattern, start

    def _glob(self, pattern: str) -> list[str]:
        """The paths that match, asked of the file system that holds them."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(f.getPath().toString() for f in found or [])

    def _version(self) -> str | None:
        """The folder of the current version, or None before the first one."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'Location'")
        return rows.first()["data_type"]

    @staticmethod
    def _record(version: str) -> str:
        return f"{version}-loads"

    def _state(self) -> tuple[DataFrame | None, set[str], list[str]]:
        """The rows of the current version, the loads they hold, and the paths of later ones."""
        version = self._version()
        rows, held = self.start, set()
        if version is not None:
            rows = self.spark.read.schema(TOTALS_DDL).parquet(version)
            if self._glob(self._record(version)):
                held = {r[0] for r in self.spark.read.text(self._record(version)).collect()}
        depth = self.pattern.count("/") + 1
        waiting = [p for p in self._glob(f"{self.loads}/{self.pattern}") if "/".join(p.split("/")[-depth:]) not in held]
        return rows, held, waiting

    def _totals(self, rows: DataFrame | None, waiting: list[str]) -> DataFrame:
        parts = [] if rows is None else [rows.select("tag", F.col("count").cast("long").alias("count"))]
        if waiting:
            parts.append(self.spark.read.schema(TOTALS_DDL).parquet(*waiting))
        if not parts:
            return self.spark.createDataFrame([], TOTALS_DDL)
        return _summed(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))

    def totals(self) -> DataFrame:
        """Current totals per tag: the compacted rows and the loads since."""
        rows, _, waiting = self._state()
        return self._totals(rows, waiting)

    def compact(self) -> DataFrame:
        """Fold all waiting loads into a new version and switch the table to it; returns the
        table, which has one row per tag. Only the old rows and the waiting loads are read."""
        rows, held, waiting = self._state()
        version = f"{self.base}/v-{uuid.uuid4().hex[:12]}"
        self._totals(rows, waiting).write.mode("errorifexists").parquet(version)
        depth = self.pattern.count("/") + 1
        names = sorted(held | {"/".join(p.split("/")[-depth:]) for p in waiting})
        self.spark.createDataFrame([(n,) for n in names], "value string").coalesce(1).write.text(self._record(version))
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{version}'")
            self.spark.sql(f"REFRESH TABLE {self.name}")
        else:
            self.spark.sql(f"CREATE TABLE {self.name} ({TOTALS_DDL}) USING parquet LOCATION '{version}'")
        return self.spark.table(self.name)
