"""Sample and preview jobs: properties that fix them without a single answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tagstream.plans import batch, tables
from tagstream.sources.tables import read_table


def test_sample_is_reproducible_and_within_bounds(spark, odd):
    posts = batch.statuses_to_posts(spark, odd)
    n = posts.count()
    first = batch.sample_posts(spark, odd, 0.01, 7)
    rows = {tuple(r) for r in first.collect()}
    assert rows == {tuple(r) for r in batch.sample_posts(spark, odd, 0.01, 7).collect()}
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert rows <= {tuple(r) for r in posts.collect()}
    assert first.select("seq").distinct().count() == len(rows)


def test_stream_preview_takes_up_to_ten_per_interval(spark, odd):
    from tagstream.functions import bucket_start

    preview = batch.stream_preview(spark, odd)
    got = {r["interval_start"]: r["n"] for r in preview.groupBy("interval_start").agg(F.count("*").alias("n")).collect()}
    posts = batch.statuses_to_posts(spark, odd)
    arrivals = spark.read.parquet(f"{odd}/statuses.parquet").select("seq", "received_at").distinct()
    per_interval = posts.join(arrivals, "seq").groupBy(
        bucket_start(F.col("received_at"), batch.ARRIVAL_INTERVAL_MICROS).alias("i")
    ).agg(F.count("*").alias("n"))
    assert got == {r["i"]: min(10, r["n"]) for r in per_interval.collect()}
    assert preview.select("seq").distinct().count() == preview.count()
    assert {tuple(r) for r in preview.drop("interval_start").collect()} <= {tuple(r) for r in posts.collect()}


def test_table_preview_shortens_long_cells(spark, small):
    rows = tables.table_preview(spark, small).collect()
    stored = {r["id"]: r for r in read_table(spark, small, "stored_posts").collect()}
    assert len(rows) == min(20, len(stored))
    for r in rows:
        full = stored[r["id_full"]]
        for c in ["id", "username", "created_at", "content", "hashtags"]:
            v = full[c]
            assert r[c] == (v if len(v) <= 20 else v[:17] + "...")
