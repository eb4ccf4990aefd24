"""The keyed tables: posts by id, hashtag totals by tag, and rejected deliveries.

Plain Parquet has no ``MERGE``, so every write goes to a partition of its own.
A batch of a stream writes the folder ``stream_id=S/batch_id=B`` of each table
with overwrite, which makes a retried batch replace exactly what its first try
wrote: a batch is never counted twice or lost, and a write costs only the size
of the batch. Readers see the tables through views:

* posts: per id, the post of the greatest ``seq`` over all partitions;
* totals: per tag, the sum of the per-batch counts.

``stream_id`` is the query id kept in the stream's checkpoint, so a restart from
the checkpoint continues the same partitions and a new checkpoint starts new
ones. Partitions pile up with batches; :func:`compact_posts` resolves them into
one table with one row per id and switches readers to it in one catalog step.

Whole-table rewrites (rebuild, merge, resume) write a new folder and then move
the catalog table to it with ``ALTER TABLE ... SET LOCATION``, so readers see
the old or the new table, never a mix, and no folder is ever deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators.posts import latest_by
from tagstream.schemas import POST_FIELDS
from tagstream.sources.totals import TOTALS_DDL, TotalsTable

POSTS_DDL = "id STRING, username STRING, created_at STRING, content STRING, hashtags STRING"
COMPACTED_POSTS_DDL = "seq BIGINT, " + POSTS_DDL
POST_BATCH_DDL = "seq BIGINT, " + POSTS_DDL + ", stream_id STRING, batch_id BIGINT"
TOTALS_BATCH_DDL = TOTALS_DDL + ", stream_id STRING, batch_id BIGINT"
TAKEDOWNS_BATCH_DDL = "id STRING, stream_id STRING, batch_id BIGINT"
REJECTS_BATCH_DDL = "seq BIGINT, id BIGINT, reason STRING, stream_id STRING, batch_id BIGINT"


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def ensure_table(spark: SparkSession, name: str, ddl: str, location: str) -> DataFrame:
    """Register ``name`` over ``location`` unless the catalog has it already.

    Rows already at the location stay; a missing location is an empty table."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def ensure_tables(
    spark: SparkSession,
    posts_name: str,
    posts_location: str,
    totals_name: str,
    totals_location: str,
) -> DataFrame:
    """Create the posts and totals tables when missing, keeping existing rows;
    returns the posts table. Safe to run any number of times."""
    posts = ensure_table(spark, posts_name, POSTS_DDL, posts_location)
    ensure_table(spark, totals_name, TOTALS_DDL, totals_location)
    return posts


def replace_table(spark: SparkSession, name: str, df: DataFrame, base: str, ddl: str) -> DataFrame:
    """Write ``df`` to a new folder under ``base`` and point table ``name`` at it.

    The switch is one catalog update, so readers see the old or the new rows."""
    location = f"{base.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def rebuild_posts_table(spark: SparkSession, name: str, base: str, posts: DataFrame) -> DataFrame:
    """Create the posts table anew from accepted ``posts``: one row per id from its
    last-arrived delivery. Nothing from the old table survives, but it is only dropped
    once the new rows are written, so a failed rebuild leaves it readable."""
    current = latest_by(posts, "id", "seq", POST_FIELDS[1:]).select(*POST_FIELDS)
    location = f"{base.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    current.write.mode("errorifexists").parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({POSTS_DDL}) USING parquet LOCATION '{location}'")
    return spark.table(name)


# Display labels of the post fields in a labelled load, as text.
POST_LABELS = {
    "created_at": "Created At",
    "username": "Username",
    "content": "Tweet Content",
    "hashtags": "Hashtags",
}


def labelled_posts(current: DataFrame) -> DataFrame:
    """Current posts with their four values under display labels, keyed by id."""
    return current.select("id", *[F.col(c).alias(label) for c, label in POST_LABELS.items()])


def load_labelled_posts(spark: SparkSession, name: str, base: str, current: DataFrame) -> DataFrame:
    """Bulk-load current posts under display labels into table ``name``."""
    ddl = "id STRING, " + ", ".join(f"`{label}` STRING" for label in POST_LABELS.values())
    return replace_table(spark, name, labelled_posts(current), base, ddl)


def merge_posts(stored: DataFrame, posts: DataFrame) -> DataFrame:
    """The posts table after merging accepted ``posts`` into ``stored`` by id.

    Each id with a new post takes all four values of its last-arrived new post;
    every other stored row stays exactly as stored. Ids compare as text. One
    full outer join on id reads each side once."""
    values = POST_FIELDS[1:]
    new = latest_by(posts, "id", "seq", values).select(
        "id", F.lit(True).alias("is_new"), *[F.col(c).alias(f"new_{c}") for c in values]
    )
    old = stored.select("id", *[F.col(c).alias(f"old_{c}") for c in values])
    merged = old.join(new, "id", "full_outer")
    is_new = F.coalesce(F.col("is_new"), F.lit(False))
    return merged.select(
        "id", *[F.when(is_new, F.col(f"new_{c}")).otherwise(F.col(f"old_{c}")).alias(c) for c in values]
    )


def resume_totals(stored_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Stored counters (decimal text) plus new ``tag, count`` occurrences, as
    64-bit counts; tags match exactly."""
    stored = stored_counts.select("tag", F.col("count").cast("long").alias("stored"))
    new = new_counts.select("tag", F.col("count").alias("added"))
    joined = stored.join(new, "tag", "full_outer")
    total = F.coalesce(F.col("stored"), F.lit(0)) + F.coalesce(F.col("added"), F.lit(0))
    return joined.select("tag", total.cast("long").alias("count"))


class BatchTables:
    """Posts, totals, rejects and takedowns written per micro-batch under one folder.

    ``stored_posts`` and ``stored_counts`` are tables from before the first batch: a post
    of any batch replaces the stored one of its id, unless that has a ``seq`` and arrived
    later, and counts add to the stored ones. A takedown names an id that must have no
    post, whether its post came before, comes later or was stored; ``stored_takedowns`` has
    the ids (``id``) named before the first batch."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        stored_posts: DataFrame | None = None,
        stored_counts: DataFrame | None = None,
        stored_takedowns: DataFrame | None = None,
    ):
        self.spark = spark
        self.stored_takedowns = stored_takedowns
        self.stored_posts = stored_posts
        self.stored_counts = stored_counts
        self.location = location.rstrip("/")
        self.posts_path = f"{self.location}/posts"
        self.totals_path = f"{self.location}/totals"
        self.rejects_path = f"{self.location}/rejects"
        self.takedowns_path = f"{self.location}/takedowns"

    def ensure(self) -> None:
        """Create the three table folders when missing, keeping any rows."""
        for path in (self.posts_path, self.totals_path, self.rejects_path):
            _mkdirs(self.spark, path)

    def _write(self, df: DataFrame, path: str, stream_id: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/stream_id={stream_id}/batch_id={batch_id}")

    def write_batch(
        self,
        stream_id: str,
        batch_id: int,
        posts: DataFrame,
        counts: DataFrame,
        rejects: DataFrame | None = None,
        takedowns: DataFrame | None = None,
    ) -> None:
        """Write one batch: takedowns first, so that no post they name ever shows, then
        posts, tag counts and rejects. A retry of the batch overwrites the same partitions."""
        if takedowns is not None:
            self._write(takedowns.select("id").distinct(), self.takedowns_path, stream_id, batch_id)
        self._write(posts.select("seq", *POST_FIELDS), self.posts_path, stream_id, batch_id)
        self._write(counts.select("tag", "count"), self.totals_path, stream_id, batch_id)
        if rejects is not None:
            self._write(rejects.select("seq", "id", "reason"), self.rejects_path, stream_id, batch_id)

    def _read(self, path: str, ddl: str) -> DataFrame:
        return (
            self.spark.read.schema(ddl)
            .option("basePath", path)
            .parquet(f"{path}/stream_id=*/batch_id=*")
            if self._has_batches(path)
            else self.spark.createDataFrame([], ddl)
        )

    def _has_batches(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/stream_id=*/batch_id=*")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.globStatus(pattern)
        return found is not None and len(found) > 0

    def post_batches(self) -> DataFrame:
        return self._read(self.posts_path, POST_BATCH_DDL)

    def latest_posts(self) -> DataFrame:
        """Per id, the last-arrived post over all batches, with its ``seq``."""
        posts = self.post_batches().select("seq", *POST_FIELDS)
        if self.stored_posts is not None:
            has_seq = "seq" in self.stored_posts.columns
            seq = F.col("seq") if has_seq else F.lit(-(2**63)).cast("long").alias("seq")
            posts = posts.unionByName(self.stored_posts.select(seq, *POST_FIELDS))
        if self.stored_takedowns is not None or self._has_batches(self.takedowns_path):
            posts = posts.join(self.takedowns(), "id", "left_anti")
        return latest_by(posts, "id", "seq", POST_FIELDS[1:]).select("seq", *POST_FIELDS)

    def takedowns(self) -> DataFrame:
        """The ids that no post may have, each once."""
        ids = self._read(self.takedowns_path, TAKEDOWNS_BATCH_DDL).select("id")
        if self.stored_takedowns is not None:
            ids = ids.unionByName(self.stored_takedowns.select("id"))
        return ids.distinct()

    def posts(self) -> DataFrame:
        """The posts table: the latest posts without ``seq``."""
        return self.latest_posts().select(*POST_FIELDS)

    def totals(self) -> DataFrame:
        """The totals table: per tag, the sum of all batches' counts."""
        counts = self._read(self.totals_path, TOTALS_BATCH_DDL).select("tag", "count")
        if self.stored_counts is not None:
            counts = counts.unionByName(self.stored_counts.select("tag", F.col("count").cast("long").alias("count")))
        return counts.groupBy("tag").agg(F.sum("count").cast("long").alias("count"))

    def rejects(self) -> DataFrame:
        return self._read(self.rejects_path, REJECTS_BATCH_DDL).select("seq", "id", "reason")

    def register(self, prefix: str) -> None:
        """Register ``{prefix}_posts``, ``{prefix}_totals`` and ``{prefix}_rejects``
        as views for SQL."""
        self.posts().createOrReplaceTempView(f"{prefix}_posts")
        self.totals().createOrReplaceTempView(f"{prefix}_totals")
        self.rejects().createOrReplaceTempView(f"{prefix}_rejects")


def compact_posts(spark: SparkSession, tables: BatchTables, name: str, base: str) -> DataFrame:
    """Resolve all batch partitions of the posts table into one table with one
    row per id and switch table ``name`` to it in one catalog step. It
    keeps ``seq``, so a delivery that lands after the compaction only replaces posts that
    arrived before it. Posts that were taken down are not in it; pass ``tables.takedowns()``
    on with it, as they also bind later posts."""
    return replace_table(spark, name, tables.latest_posts(), base, COMPACTED_POSTS_DDL)


def compact_totals(spark: SparkSession, tables: BatchTables, name: str, base: str) -> DataFrame:
    """Fold the batches of the totals table that table ``name`` does not hold yet into it and
    switch readers to the result, which has one row per tag.

    It may run at any time and as often as wanted, each time reading the compacted rows and
    the newer batches only. A batch that was written but not finished before the
    compaction is written again by the stream; its name is on record, so it counts once,
    also if the stream goes on in a new folder with the same checkpoint."""
    return totals_table(spark, tables, name, base).compact()


def totals_table(spark: SparkSession, tables: BatchTables, name: str, base: str) -> TotalsTable:
    """The totals of ``tables`` as a compacted table ``name`` and the batches since."""
    return TotalsTable(spark, name, base, tables.totals_path, "stream_id=*/batch_id=*", tables.stored_counts)


def checkpoint_stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id a streaming query keeps in its checkpoint across restarts."""
    line = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return json.loads(line)["id"]
