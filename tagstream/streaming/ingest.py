"""Restartable ingest streams: statuses or raw JSON feed messages in, posts
upserted by id, all-time hashtag totals, quarantined rejects and per-batch
metrics out.

Each micro-batch is persisted once and written from the executors into its own
``stream_id/batch_id`` partitions of the batch tables (see
:mod:`tagstream.sources.store`). Spark replays a failed batch with the same id
and the same rows, and the overwrite makes the replay idempotent; the stream's
offsets and de-duplication state live in the checkpoint.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators.hashtags import hashtag_counts
from tagstream.operators.posts import latest_by
from tagstream.operators.validation import POST_COLUMNS, reject_reason, statuses_to_posts
from tagstream.schemas import POST_FIELDS
from tagstream.sources.feed import feed_posts, feed_rejects, parse_feed
from tagstream.sources.store import BatchTables, checkpoint_stream_id
from tagstream.streaming.start import start_stream


def dedupe_deliveries(statuses: DataFrame) -> DataFrame:
    """Drop repeated landings of a message (same ``seq``) across batches.

    Files may be picked up in any order, so no watermark bounds the state: one would
    also drop first landings that come late. The state is one key a message, which
    :func:`tagstream.streaming.start.start_stream` keeps on disk."""
    return statuses.dropDuplicates(["seq"])


def print_preview(posts: DataFrame, batch_id: int, rows: int) -> None:
    """Console preview of a batch: up to ``rows`` posts."""
    print(f"-- batch {batch_id}")
    posts.show(rows, truncate=False)


class _StreamId:
    """The checkpoint's query id, read once per process."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark, self.checkpoint, self.value = spark, checkpoint, None

    def __call__(self) -> str:
        if self.value is None:
            self.value = checkpoint_stream_id(self.spark, self.checkpoint)
        return self.value


def _write_metrics(
    spark: SparkSession, tables: BatchTables, stream_id: str, batch_id: int, started: float, counts: dict
) -> None:
    row = [(counts["arrived"], counts["accepted"], counts["rejected"], started, time.time())]
    metrics = spark.createDataFrame(
        row, "arrived BIGINT, accepted BIGINT, rejected BIGINT, started DOUBLE, finished DOUBLE"
    ).select(
        "arrived",
        "accepted",
        "rejected",
        F.timestamp_micros((F.col("started") * 1e6).cast("long")).alias("started_at"),
        ((F.col("finished") - F.col("started")) * 1000).cast("long").alias("duration_ms"),
    )
    metrics.coalesce(1).write.mode("overwrite").parquet(
        f"{tables.location}/metrics/stream_id={stream_id}/batch_id={batch_id}"
    )


def run_status_ingest(
    spark: SparkSession,
    statuses: DataFrame,
    location: str,
    checkpoint: str,
    trigger: dict | None = None,
    preview_rows: int = 10,
    wait: bool = True,
    on_batch: Callable[[int], None] | None = None,
    stored_posts: DataFrame | None = None,
    stored_counts: DataFrame | None = None,
):
    """Run the status ingest stream into the batch tables at ``location``.

    Per batch, in order: make sure the tables exist, upsert the accepted posts
    (reduced to the last arrival per id within the batch), add the batch's tag
    counts, quarantine rejected deliveries with their reason, record batch
    metrics and print a preview of up to ``preview_rows`` posts. Returns the
    streaming query (finished when ``wait``) and the tables, which continue from
    ``stored_posts`` and ``stored_counts`` if given."""
    tables = BatchTables(spark, location, stored_posts, stored_counts)
    stream_id = _StreamId(spark, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        started = time.time()
        tables.ensure()
        batch = batch.withColumn("reason", reject_reason()).persist()
        try:
            # Counting fills the cache that the writes read.
            outcomes = batch.groupBy(F.col("reason").isNull().alias("ok")).agg(F.count(F.lit(1)).alias("n"))
            by_outcome = {r["ok"]: r["n"] for r in outcomes.collect()}
            accepted, rejected = by_outcome.get(True, 0), by_outcome.get(False, 0)
            posts = statuses_to_posts(batch.where(F.col("reason").isNull()), dedupe=False)
            if accepted + rejected:
                # An empty batch (for example one that only moves the watermark)
                # has nothing to add to the tables.
                latest = latest_by(posts, "id", "seq", POST_FIELDS[1:])
                counts = hashtag_counts(posts)
                rejects = batch.where(F.col("reason").isNotNull()).select("seq", "id", "reason")
                tables.write_batch(stream_id(), batch_id, latest, counts, rejects)
            _write_metrics(
                spark,
                tables,
                stream_id(),
                batch_id,
                started,
                {"arrived": accepted + rejected, "accepted": accepted, "rejected": rejected},
            )
            if preview_rows and accepted:
                print_preview(posts.select(*POST_COLUMNS), batch_id, preview_rows)
            if on_batch is not None:
                on_batch(batch_id)
        finally:
            batch.unpersist()

    # Every column kept here is shuffled by the de-duplication and cached with the batch.
    needed = statuses.select("seq", "id", "created_at", "user", "text", "entities")
    writer = dedupe_deliveries(needed).writeStream.foreachBatch(handle)
    query = start_stream(spark, writer, checkpoint, trigger, wait)
    return query, tables


def run_feed_ingest(
    spark: SparkSession,
    messages: DataFrame,
    location: str,
    checkpoint: str,
    trigger: dict | None = None,
    preview_rows: int = 0,
    wait: bool = True,
    on_batch: Callable[[int], None] | None = None,
    stored_posts: DataFrame | None = None,
    stored_counts: DataFrame | None = None,
    take_down: bool = False,
    stored_takedowns: DataFrame | None = None,
):
    """Run the raw JSON feed ingest into the batch tables at ``location``.

    Messages are parsed with a declared schema; ``msg_offset`` orders them like
    ``seq``. Rejected messages are quarantined with ``msg_offset``, the raw
    payload and the reason; accepted ones are upserted by id and counted. The tables
    continue from the stored ones if given.

    With ``take_down``, deletion notices are neither posts nor rejects: the id they name has
    no post from then on, whatever arrives later. Otherwise they are rejects like any
    message without an id."""
    tables = BatchTables(spark, location, stored_posts, stored_counts, stored_takedowns)
    stream_id = _StreamId(spark, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.ensure()
        parsed = parse_feed(batch).persist()
        try:
            messages = parsed.where("deleted_id is null") if take_down else parsed
            named = parsed.where("deleted_id is not null").select(F.col("deleted_id").cast("string").alias("id"))
            posts = feed_posts(messages)
            latest = latest_by(posts, "id", "seq", POST_FIELDS[1:])
            counts = hashtag_counts(posts)
            tables.write_batch(stream_id(), batch_id, latest, counts, takedowns=named if take_down else None)
            rejects = feed_rejects(messages)
            rejects.write.mode("overwrite").parquet(
                f"{tables.location}/quarantine/stream_id={stream_id()}/batch_id={batch_id}"
            )
            if preview_rows:
                print_preview(posts.select(*POST_COLUMNS), batch_id, preview_rows)
            if on_batch is not None:
                on_batch(batch_id)
        finally:
            parsed.unpersist()

    query = start_stream(spark, messages.writeStream.foreachBatch(handle), checkpoint, trigger, wait)
    return query, tables


def read_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Quarantined feed messages written by :func:`run_feed_ingest`."""
    path = f"{location.rstrip('/')}/quarantine"
    return spark.read.schema(
        "msg_offset BIGINT, arrived_at TIMESTAMP, payload STRING, reason STRING, stream_id STRING, batch_id BIGINT"
    ).option("basePath", path).parquet(f"{path}/stream_id=*/batch_id=*").select(
        "msg_offset", "arrived_at", "payload", "reason"
    )


def read_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Per-batch metrics written by :func:`run_status_ingest`."""
    path = f"{location.rstrip('/')}/metrics"
    return spark.read.option("basePath", path).parquet(f"{path}/stream_id=*/batch_id=*")
