"""Write-side behaviour of the keyed tables and the stream jobs: repeated runs
change nothing, readers switch tables in one step, and streams give the batch
answer for any cut into batches and after restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagstream import schemas
from tagstream.operators.hashtags import hashtag_counts
from tagstream.operators.text import watched_terms
from tagstream.operators.validation import statuses_to_posts
from tagstream.plans import tables
from tagstream.session import new_run_dir
from tagstream.sources import store
from tagstream.sources.tables import read_statuses, read_stream, read_table, table_path
from tagstream.streaming import jobs
from tagstream.streaming.ingest import run_status_ingest
from tests.conftest import duck, sql_rows, spark_rows
from tagstream.plans import batch, text
from tagstream.plans.sql_parts import OCCURRENCES


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_twice_gives_the_same_table(spark, small):
    run = new_run_dir(spark, "merge-twice")
    stored = store.ensure_table(spark, "posts_merge_twice", store.POSTS_DDL, table_path(small, "stored_posts"))
    posts = statuses_to_posts(read_statuses(spark, small))
    once = _rows(store.replace_table(spark, "posts_merge_twice", store.merge_posts(stored, posts), run, store.POSTS_DDL))
    again = store.merge_posts(spark.table("posts_merge_twice"), posts)
    twice = _rows(store.replace_table(spark, "posts_merge_twice", again, run, store.POSTS_DDL))
    assert once == twice
    assert len({r[0] for r in once}) == len(once)


def test_replace_table_switches_readers_in_one_step(spark, small):
    run = new_run_dir(spark, "switch")
    first = spark.createDataFrame([("1", "a", "t", "c", "x")], store.POSTS_DDL)
    second = spark.createDataFrame([("2", "b", "t", "c", "y")], store.POSTS_DDL)
    store.replace_table(spark, "posts_switch", first, run, store.POSTS_DDL)
    old_location = spark.sql("DESCRIBE TABLE EXTENDED posts_switch").where("col_name = 'Location'").first()[1]
    store.replace_table(spark, "posts_switch", second, run, store.POSTS_DDL)
    assert _rows(spark.table("posts_switch")) == [("2", "b", "t", "c", "y")]
    # The old rows are still where they were: nothing was deleted.
    assert _rows(spark.read.parquet(old_location)) == [("1", "a", "t", "c", "x")]


def test_ensure_tables_keeps_rows_and_repeats_cleanly(spark, small):
    run = new_run_dir(spark, "ensure")
    for _ in range(3):
        posts = store.ensure_tables(
            spark, "posts_ensure", table_path(small, "stored_posts"), "totals_ensure", f"{run}/totals"
        )
    assert posts.count() == read_table(spark, small, "stored_posts").count()
    assert spark.table("totals_ensure").count() == 0


def test_repeated_totals_load_is_not_added_again(spark, small):
    run = new_run_dir(spark, "loads")
    posts = statuses_to_posts(read_statuses(spark, small), ["received_at"], columns=("hashtags", "received_at"))
    path = f"{run}/totals"
    day = F.date_format("received_at", "yyyy-MM-dd")
    tables.write_totals_loads(posts, path, day)
    first = _rows(tables.read_totals_loads(spark, path))
    one_day = posts.where(F.to_date("received_at") == F.lit("2026-03-03"))
    tables.write_totals_loads(one_day, path, day)
    assert _rows(tables.read_totals_loads(spark, path)) == first
    assert first == _rows(hashtag_counts(posts))


def test_loads_within_a_day_add_up(spark, small):
    run = new_run_dir(spark, "loads")
    posts = statuses_to_posts(read_statuses(spark, small), ["seq"], columns=("hashtags", "seq"))
    halves = [posts.where(F.col("seq") % 2 == half) for half in (0, 1)]
    for half in (0, 1, 0):  # the last one repeats the first
        tables.write_totals_loads(halves[half], f"{run}/totals", F.lit(f"load-{half}"))
    assert _rows(tables.read_totals_loads(spark, f"{run}/totals")) == _rows(hashtag_counts(posts))


def test_failed_rebuild_leaves_the_old_table(spark, small):
    run = new_run_dir(spark, "rebuild")
    posts = statuses_to_posts(read_statuses(spark, small), ["seq"])
    before = store.rebuild_posts_table(spark, "posts_rebuild", run, posts).count()
    broken = posts.withColumn("content", F.raise_error(F.lit("injected")).cast("string"))
    with pytest.raises(Exception, match="injected"):
        store.rebuild_posts_table(spark, "posts_rebuild", run, broken)
    assert spark.table("posts_rebuild").count() == before > 0


def test_files_landed_in_reverse_order_lose_nothing(spark, small):
    run = new_run_dir(spark, "reverse")
    statuses = read_table(spark, small, "statuses")
    parts = statuses.select(F.ntile(4).over(Window.orderBy(F.desc("seq"))).alias("part"), "*").persist()
    for part in range(1, 5):  # newest first
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{run}/in")
    for checkpoint in ("cp", "cp"):  # the second run restarts the stream
        stream = spark.readStream.schema(statuses.schema).option("maxFilesPerTrigger", 1).parquet(f"{run}/in")
        jobs.run_updates(jobs.running_hashtag_totals(stream), f"{run}/out", f"{run}/{checkpoint}", {"availableNow": True})
    got = spark_rows(jobs.read_latest(spark, f"{run}/out", jobs.TOTALS_DDL, ["tag"], ["count"]))
    assert got == sql_rows(duck(small), batch.HASHTAG_COUNTS_SQL)
    # A new checkpoint is a new stream over the same input: its counts add up.
    jobs.run_updates(jobs.running_hashtag_totals(stream), f"{run}/out", f"{run}/new", {"availableNow": True})
    twice = spark_rows(jobs.read_latest(spark, f"{run}/out", jobs.TOTALS_DDL, ["tag"], ["count"]))
    assert sum(n for _, n in twice) == 2 * sum(n for _, n in got)


def test_ingest_continues_from_stored_and_from_compacted_tables(spark, small):
    run = new_run_dir(spark, "continue")
    statuses = read_table(spark, small, "statuses")
    stored = {
        "stored_posts": read_table(spark, small, "stored_posts"),
        "stored_counts": read_table(spark, small, "stored_tag_counts"),
    }
    for half in range(2):
        # Copies of a delivery share their half.
        statuses.where(F.col("seq") % 2 == half).coalesce(1).write.mode("append").parquet(f"{run}/in")
        stream = spark.readStream.schema(statuses.schema).parquet(f"{run}/in")
        _, tables_ = run_status_ingest(
            spark, stream, f"{run}/batches-{half}", f"{run}/cp", {"availableNow": True}, preview_rows=0, **stored
        )
        read = tables_.posts().inputFiles() + tables_.totals().inputFiles()
        assert half == 0 or not any("/batches-0/" in f for f in read)
        stored = {
            "stored_posts": store.compact_posts(spark, tables_, "posts_continue", f"{run}/posts"),
            "stored_counts": store.compact_totals(spark, tables_, "totals_continue", f"{run}/totals"),
        }
    con = duck(small)
    assert spark_rows(stored["stored_posts"].drop("seq")) == sql_rows(con, tables.POSTS_UPSERT_INTO_STORED_SQL)
    assert spark_rows(stored["stored_counts"]) == sql_rows(con, tables.HASHTAG_TOTALS_RESUME_SQL)


def test_ingest_reads_and_shuffles_only_what_posts_need(spark, small, capsys):
    run = new_run_dir(spark, "narrow")
    stream = read_stream(spark, table_path(small, "statuses"), schemas.STATUSES)
    query, _ = run_status_ingest(spark, stream, f"{run}/tables", f"{run}/cp", {"availableNow": True}, 0)
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    assert "text#" in plan and "StreamingDeduplicate" in plan
    assert "lang#" not in plan and "received_at#" not in plan


def _land_in_parts(spark, root, name, schema, parts, folder):
    df = read_table(spark, root, name)
    key = "seq" if "seq" in df.columns else "line_id"
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return read_stream(spark, folder + "/*", schema, max_files_per_trigger=1)


def test_running_totals_over_many_batches_and_a_restart(spark, odd):
    run = new_run_dir(spark, "running")
    stream = _land_in_parts(spark, odd, "statuses", schemas.STATUSES, 4, f"{run}/landing")
    once = {"availableNow": True}
    jobs.run_updates(jobs.running_hashtag_totals(stream), f"{run}/updates", f"{run}/cp", once)
    jobs.run_updates(jobs.running_hashtag_totals(stream), f"{run}/updates", f"{run}/cp", once)
    got = spark_rows(jobs.read_latest(spark, f"{run}/updates", jobs.TOTALS_DDL, ["tag"], ["count"]))
    assert got == sql_rows(duck(odd), batch.HASHTAG_COUNTS_SQL)


def test_dedup_and_alerts_over_many_batches(spark, odd):
    run = new_run_dir(spark, "alerts")
    stream = _land_in_parts(spark, odd, "statuses", schemas.STATUSES, 3, f"{run}/landing")
    terms = watched_terms(read_table(spark, odd, "keywords"))
    once = {"availableNow": True}
    for _ in range(2):
        jobs.run_append(jobs.keyword_alerts(stream, terms), f"{run}/alerts", f"{run}/cp", once)
    assert spark_rows(spark.read.parquet(f"{run}/alerts")) == sql_rows(duck(odd), text.KEYWORD_FILTER_JOB_SQL)


def test_word_counts_over_many_batches(spark, small):
    run = new_run_dir(spark, "words")
    stream = _land_in_parts(spark, small, "text_lines", schemas.TEXT_LINES, 3, f"{run}/landing")
    jobs.run_updates(jobs.stream_word_counts(stream), f"{run}/updates", f"{run}/cp", {"availableNow": True})
    got = spark_rows(jobs.read_latest(spark, f"{run}/updates", jobs.WORDS_DDL, ["word"], ["count"]))
    assert got == sql_rows(duck(small), text.WORD_COUNTS_SQL)


def test_watermarked_windows_never_exceed_the_exact_counts(spark, small):
    from tagstream.plans import streams

    got = {(r["window_start"], r["tag"]): r["count"] for r in streams.stream_windowed_counts_with_watermark(spark, small).collect()}
    exact = sql_rows(
        duck(small),
        f"""WITH {OCCURRENCES}
        SELECT make_timestamp((epoch_us(created_ts) // 600000000) * 600000000) AS w, tag, count(*) FROM occ GROUP BY ALL""",
    )
    exact_map = {(w, t): c for (w, t, c) in exact}
    assert got and all(c <= exact_map[k] for k, c in got.items())


def test_batch_metrics_add_up(spark, small):
    from tagstream.plans import streams

    rows = streams.stream_batch_metrics(spark, small).collect()
    deliveries = read_table(spark, small, "statuses").select("seq").distinct().count()
    assert sum(r["arrived"] for r in rows) == deliveries
    assert all(r["arrived"] == r["accepted"] + r["rejected"] and r["duration_ms"] >= 0 for r in rows)


def test_edit_history_stitches_small_slices(spark, odd):
    from tagstream.operators.posts import post_edit_history

    posts = statuses_to_posts(read_statuses(spark, odd))
    got = spark_rows(post_edit_history(posts, slice_size=3))
    assert got == sql_rows(duck(odd), batch.POST_EDIT_HISTORY_SQL)
