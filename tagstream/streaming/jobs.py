"""Stream jobs besides the ingest: running totals, de-duplication, keyword
alerts, word counts, windowed trends, sessions and quarantine.

Every job runs under a checkpoint. Jobs that keep running aggregates use
``update`` output and write each batch's updated rows to the batch's own
partition (a replayed batch overwrites it); the current value of a key is its
row from the latest batch. Append-only results use the parquet file sink,
whose commit log makes them exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators.hashtags import occurrences
from tagstream.operators.sessions import sessionize
from tagstream.operators.text import mentions_any
from tagstream.functions import word_count_tokens
from tagstream.operators.validation import statuses_to_posts
from tagstream.sources.feed import feed_rejects, parse_feed
from tagstream.sources.store import checkpoint_stream_id
from tagstream.streaming.ingest import dedupe_deliveries
from tagstream.streaming.start import start_stream


def run_updates(
    aggregate: DataFrame, location: str, checkpoint: str, trigger: dict | None = None, wait: bool = True
):
    """Run a streaming aggregate in ``update`` mode, writing each batch's updated
    rows to ``{location}/stream_id=S/batch_id=N``. A stream keeps its id across
    restarts; a new checkpoint is a new stream beside the old ones."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        stream_id = checkpoint_stream_id(batch.sparkSession, checkpoint)
        batch.write.mode("overwrite").parquet(f"{location}/stream_id={stream_id}/batch_id={batch_id}")

    writer = aggregate.writeStream.outputMode("update").foreachBatch(handle)
    return start_stream(aggregate.sparkSession, writer, checkpoint, trigger, wait)


def read_latest(spark: SparkSession, location: str, ddl: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current rows of a :func:`run_updates` table: per key and stream, the counts of
    the latest batch that updated them, summed over the streams."""
    path = f"{location.rstrip('/')}"
    updates = spark.read.schema(f"{ddl}, stream_id STRING, batch_id BIGINT").option("basePath", path).parquet(path)
    latest = updates.groupBy(*keys, "stream_id").agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.groupBy(*keys).agg(*[F.sum(f"v.{c}").alias(c) for c in values])


def run_append(
    frame: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    wait: bool = True,
    output_mode: str = "append",
):
    """Append a stream to a parquet folder through the exactly-once file sink."""
    writer = frame.writeStream.format("parquet").outputMode(output_mode).option("path", path)
    return start_stream(frame.sparkSession, writer, checkpoint, trigger, wait)


# --- the jobs ---------------------------------------------------------------


def running_hashtag_totals(statuses: DataFrame) -> DataFrame:
    """All-time occurrences per tag over a status stream, never windowed."""
    posts = statuses_to_posts(dedupe_deliveries(statuses), dedupe=False)
    return occurrences(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("count"))


TOTALS_DDL = "tag STRING, count BIGINT"


def trending_sliding_windows(
    statuses: DataFrame, length: str = "1 hour", every: str = "15 minutes"
) -> DataFrame:
    """Occurrences per tag in sliding windows of creation time. No watermark on
    creation time: late rows update their windows however late they are."""
    posts = statuses_to_posts(dedupe_deliveries(statuses), ["created_ts"], dedupe=False)
    occ = occurrences(posts, ("created_ts",))
    counts = occ.groupBy(F.window("created_ts", length, every).alias("w"), "tag").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "count"
    )


TRENDING_DDL = "window_start TIMESTAMP, window_end TIMESTAMP, tag STRING, count BIGINT"


def windowed_counts_with_watermark(
    statuses: DataFrame, length: str = "10 minutes", lateness: str = "10 minutes"
) -> DataFrame:
    """Occurrences per tag in tumbling windows of creation time, emitted once a
    window closes. Rows older than the watermark (newest creation time minus
    ``lateness``) are dropped, which bounds the state. Copies of a message share
    their creation time, so the same watermark bounds their de-duplication."""
    accepted = statuses_to_posts(
        statuses.withWatermark("created_at", lateness).dropDuplicatesWithinWatermark(["seq"]),
        ["created_ts"],
        dedupe=False,
    )
    occ = occurrences(accepted, ("created_ts",))
    counts = occ.groupBy(F.window("created_ts", length).alias("w"), "tag").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "count"
    )


def stream_word_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """Running ``word, count`` over landed text lines."""
    words = lines.select(F.explode(word_count_tokens(F.col(column))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


WORDS_DDL = "word STRING, count BIGINT"


def keyword_alerts(statuses: DataFrame, terms: list[str]) -> DataFrame:
    """Deliveries whose raw text mentions a watched term, each seq once."""
    deduped = dedupe_deliveries(statuses)
    return deduped.where(mentions_any(F.col("text"), terms)).select("seq", "id", "text")


def feed_quarantine(messages: DataFrame) -> DataFrame:
    """Rejected raw feed messages with their reason."""
    return feed_rejects(parse_feed(messages))


def session_events(statuses: DataFrame) -> DataFrame:
    """Accepted deliveries as ``seq, username, created_ts`` events for sessions."""
    posts = statuses_to_posts(dedupe_deliveries(statuses), ["created_ts"], dedupe=False)
    return posts.select("seq", "username", "created_ts")


def user_sessions(spark: SparkSession, events_path: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions over every event the stream has landed so far, late ones included."""
    events = spark.read.schema("seq BIGINT, username STRING, created_ts TIMESTAMP").parquet(events_path)
    # Rows sharing a seq are the same delivery, so a distinct over the three
    # columns removes any repeat with a hash aggregate.
    return sessionize(events.distinct(), "username", "created_ts", gap_minutes)
