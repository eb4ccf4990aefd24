"""Stream jobs run to completion over the landed tables.

Each function streams a landed table (every file present when it starts, via
an ``availableNow`` trigger) into a fresh folder under the shared work folder
and returns what the job wrote, read back. In production the same jobs run with
a processing-time trigger against a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators.posts import midpoint_seq
from tagstream.session import new_run_dir
from tagstream.sources.tables import TABLE_SCHEMAS, read_stream, read_table, read_table_stream
from tagstream.streaming import jobs
from tagstream.streaming.ingest import read_metrics, run_feed_ingest, run_status_ingest
from tagstream.operators.text import watched_terms
from tagstream.plans.sql_parts import OCCURRENCES, POSTS

ONCE = {"availableNow": True}


def status_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Statuses streamed into the posts and totals tables; returns the posts table."""
    run = new_run_dir(spark, "status-ingest")
    _, tables = run_status_ingest(
        spark, read_table_stream(spark, root, "statuses"), f"{run}/tables", f"{run}/checkpoint", ONCE
    )
    return tables.posts()


def stream_batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch: deliveries arrived, accepted and rejected, start and duration."""
    run = new_run_dir(spark, "batch-metrics")
    run_status_ingest(
        spark,
        read_table_stream(spark, root, "statuses"),
        f"{run}/tables",
        f"{run}/checkpoint",
        ONCE,
        preview_rows=0,
    )
    return read_metrics(spark, f"{run}/tables")


def json_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The raw JSON feed streamed into the posts and totals tables; returns posts."""
    run = new_run_dir(spark, "feed-ingest")
    _, tables = run_feed_ingest(
        spark, read_table_stream(spark, root, "feed_messages"), f"{run}/tables", f"{run}/checkpoint", ONCE
    )
    return tables.posts()


def feed_takedowns(spark: SparkSession, root: str) -> DataFrame:
    """The raw JSON feed streamed into the posts table with its deletion notices honoured:
    no id that a notice names has a post, whichever came first."""
    run = new_run_dir(spark, "takedowns")
    messages = read_table_stream(spark, root, "feed_messages")
    _, tables = run_feed_ingest(spark, messages, f"{run}/tables", f"{run}/checkpoint", ONCE, take_down=True)
    return tables.posts()


def stream_ingest_onto_stored(spark: SparkSession, root: str) -> DataFrame:
    """Statuses streamed into the posts and totals that an earlier run left, under a new
    checkpoint; returns the totals."""
    run = new_run_dir(spark, "onto-stored")
    _, tables = run_status_ingest(
        spark,
        read_table_stream(spark, root, "statuses"),
        f"{run}/tables",
        f"{run}/checkpoint",
        ONCE,
        stored_posts=read_table(spark, root, "stored_posts"),
        stored_counts=read_table(spark, root, "stored_tag_counts"),
    )
    return tables.totals()


def stream_restart_totals(spark: SparkSession, root: str, stop_seq: int | None = None) -> DataFrame:
    """Totals per tag when a stream stops after the deliveries up to ``stop_seq`` (by default
    the middle), and after it restarts from its checkpoint and finishes.

    The archive is landed in two steps, as it arrived: the stream has read all there is when
    it stops, and finds the rest when it starts again."""
    run = new_run_dir(spark, "restart")
    archive = read_table(spark, root, "statuses")
    stop_seq = midpoint_seq(archive) if stop_seq is None else stop_seq
    out = f"{run}/updates"
    for step, part in enumerate([archive.where(F.col("seq") <= stop_seq), archive.where(F.col("seq") > stop_seq)]):
        part.write.mode("append").parquet(f"{run}/landing")
        landed = read_stream(spark, f"{run}/landing", TABLE_SCHEMAS["statuses"])
        jobs.run_updates(jobs.running_hashtag_totals(landed), out, f"{run}/checkpoint", ONCE)
        totals = jobs.read_latest(spark, out, jobs.TOTALS_DDL, ["tag"], ["count"])
        totals.write.parquet(f"{run}/totals-{step}")
    at_stop, at_end = (spark.read.parquet(f"{run}/totals-{step}") for step in (0, 1))
    joined = at_end.join(at_stop.withColumnRenamed("count", "at_stop"), "tag", "left")
    return joined.select("tag", F.coalesce("at_stop", F.lit(0)).cast("long").alias("count_at_stop"), "count")


STREAM_RESTART_TOTALS_SQL = f"""WITH {OCCURRENCES},
middle AS (SELECT (min(seq) + max(seq)) // 2 AS stop_seq FROM statuses)
SELECT tag, count(*) FILTER (seq <= stop_seq) AS count_at_stop, count(*) AS count
FROM occ, middle GROUP BY tag"""


def stream_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every unusable raw feed message with its reason, appended as the stream runs."""
    run = new_run_dir(spark, "feed-quarantine")
    out = f"{run}/quarantine"
    jobs.run_append(
        jobs.feed_quarantine(read_table_stream(spark, root, "feed_messages")), out, f"{run}/checkpoint", ONCE
    )
    return spark.read.parquet(out)


def running_hashtag_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time tag totals kept by a stateful stream, updated each batch."""
    run = new_run_dir(spark, "running-totals")
    out = f"{run}/updates"
    jobs.run_updates(
        jobs.running_hashtag_totals(read_table_stream(spark, root, "statuses")), out, f"{run}/checkpoint", ONCE
    )
    return jobs.read_latest(spark, out, jobs.TOTALS_DDL, ["tag"], ["count"])


def stream_dedup_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The status stream with repeated landings of a message removed."""
    run = new_run_dir(spark, "dedup")
    out = f"{run}/deliveries"
    jobs.run_append(
        jobs.dedupe_deliveries(read_table_stream(spark, root, "statuses")), out, f"{run}/checkpoint", ONCE
    )
    return spark.read.parquet(out)


def stream_keyword_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries mentioning a watched keyword, alerted once each."""
    run = new_run_dir(spark, "keyword-alerts")
    out = f"{run}/alerts"
    terms = watched_terms(read_table(spark, root, "keywords"))
    jobs.run_append(
        jobs.keyword_alerts(read_table_stream(spark, root, "statuses"), terms), out, f"{run}/checkpoint", ONCE
    )
    return spark.read.parquet(out)


def stream_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running word counts over landed text lines."""
    run = new_run_dir(spark, "word-counts")
    out = f"{run}/updates"
    jobs.run_updates(
        jobs.stream_word_counts(read_table_stream(spark, root, "text_lines")), out, f"{run}/checkpoint", ONCE
    )
    return jobs.read_latest(spark, out, jobs.WORDS_DDL, ["word"], ["count"])


def stream_trending_sliding_windows(spark: SparkSession, root: str) -> DataFrame:
    """Tag counts in one-hour windows of creation time every fifteen minutes."""
    run = new_run_dir(spark, "trending")
    out = f"{run}/updates"
    jobs.run_updates(
        jobs.trending_sliding_windows(read_table_stream(spark, root, "statuses")), out, f"{run}/checkpoint", ONCE
    )
    return jobs.read_latest(
        spark, out, jobs.TRENDING_DDL, ["window_start", "window_end", "tag"], ["count"]
    )


def stream_windowed_counts_with_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Tag counts in ten-minute windows of creation time, closed by a watermark."""
    run = new_run_dir(spark, "watermarked")
    out = f"{run}/windows"
    jobs.run_append(
        jobs.windowed_counts_with_watermark(read_table_stream(spark, root, "statuses")),
        out,
        f"{run}/checkpoint",
        ONCE,
    )
    return spark.read.parquet(out)


def stream_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions of each author with thirty quiet minutes between them."""
    run = new_run_dir(spark, "sessions")
    out = f"{run}/events"
    jobs.run_append(
        jobs.session_events(read_table_stream(spark, root, "statuses")), out, f"{run}/checkpoint", ONCE
    )
    return jobs.user_sessions(spark, out, 30)


STREAM_TRENDING_SLIDING_WINDOWS_SQL = f"""WITH {OCCURRENCES},
w AS (SELECT tag, (epoch_us(created_ts) // 900000000 - k) * 900000000 AS s
      FROM occ, range(0, 4) AS r(k))
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 3600000000) AS window_end, tag, count(*) AS count
FROM w GROUP BY ALL"""

STREAM_USER_SESSIONS_SQL = f"""WITH {POSTS},
e AS (SELECT username, epoch_us(created_ts) AS t FROM posts),
f AS (SELECT username, t,
             CASE WHEN t - lag(t) OVER (PARTITION BY username ORDER BY t) < 1800000000 THEN 0 ELSE 1 END AS cut
      FROM e),
g AS (SELECT username, t,
             sum(cut) OVER (PARTITION BY username ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT username, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 1800000000) AS session_end,
       count(*) AS posts
FROM g GROUP BY username, sid"""
