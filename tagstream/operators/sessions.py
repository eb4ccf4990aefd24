"""Activity sessions: an author's posts separated by a quiet gap.

Two consecutive posts of an author belong to one session when the later one is
less than ``gap`` after the earlier one. A hot author can hold a large share of
all posts, so sessions are built in two steps that never put one author's whole
timeline into one task:

1. within each (author, hour) chunk, sort and cut at gaps;
2. merge the chunk sessions of each author across chunk borders. An author has
   at most a few chunk sessions per hour, so this step works on small rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.time import MICROS_PER_HOUR


def sessionize(
    events: DataFrame,
    key: str = "username",
    ts: str = "created_ts",
    gap_minutes: int = 30,
    chunk_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """``key, session_start, session_end, posts``: one row per session, with
    ``session_end`` the last post's time plus the gap."""
    gap = gap_minutes * 60 * 1_000_000
    t = events.select(key, F.unix_micros(F.col(ts)).alias("t")).withColumn(
        "chunk", F.floor(F.col("t") / F.lit(chunk_micros))
    )
    in_chunk = Window.partitionBy(key, "chunk").orderBy("t")
    cuts = t.withColumn(
        "cut", F.coalesce((F.col("t") - F.lag("t").over(in_chunk)) >= gap, F.lit(True)).cast("int")
    ).withColumn("sid", F.sum("cut").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = cuts.groupBy(key, "chunk", "sid").agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("posts")
    )
    across = Window.partitionBy(key).orderBy("first")
    merged = pieces.withColumn(
        "cut",
        F.coalesce((F.col("first") - F.lag("last").over(across)) >= gap, F.lit(True)).cast("int"),
    ).withColumn("session", F.sum("cut").over(across.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = merged.groupBy(key, "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("posts").alias("posts")
    )
    return sessions.select(
        key,
        F.timestamp_micros("first").alias("session_start"),
        F.timestamp_micros(F.col("last") + F.lit(gap)).alias("session_end"),
        F.col("posts").cast("long").alias("posts"),
    )
