"""Hand-written cases for the cleaning rules, the word count and the ingest
stream across batches and a restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagstream import schemas
from tagstream.functions import format_created_at, normalize_text
from tagstream.operators import text
from tagstream.operators.text import count_words, parse_word_counts, format_word_counts
from tagstream.operators.validation import reject_malformed, statuses_to_posts
from tagstream.operators.hashtags import hashtag_counts
from tagstream.operators.posts import current_posts
from tagstream.session import new_run_dir
from tagstream.sources.tables import read_stream
from tagstream.streaming.ingest import run_status_ingest

CLEANING = [
    ("Hello, World! #Spark", "hello world spark"),
    ("RT @bob_1: see https://t.co/Ab3 #x", "rt bob see httpstcoab x"),
    ("\n\tHi there\r\n", "hi there"),
    ("a\r\nb\rc\nd", "a b c d"),
    ("a\n\nb", "a  b"),
    ("a\tb", "a\tb"),
    ("a 1 b", "a  b"),
    ("Café naïve", "caf nave"),
    ("日本語 123 🙂", ""),
    ("a\u000bb", "a\u000bb"),
    ("a\r1\nb", "a b"),
    ("1 a 2", "a"),
    (None, None),
]


def test_normalize_text_cases(spark):
    df = spark.createDataFrame(CLEANING, "text STRING, want STRING")
    rows = df.select(normalize_text(F.col("text")).alias("got"), "want").collect()
    assert [r["got"] for r in rows] == [r["want"] for r in rows]


def test_normalize_text_is_idempotent(spark):
    df = spark.createDataFrame(CLEANING, "text STRING, want STRING")
    once = df.select(normalize_text(F.col("text")).alias("c"))
    twice = once.select(F.col("c"), normalize_text(F.col("c")).alias("cc")).collect()
    assert all(r["c"] == r["cc"] for r in twice)


def test_created_at_twelve_hour_clock(spark):
    times = [dt.datetime(2020, 1, 29, 13, 5, 9), dt.datetime(2020, 1, 29, 0, 5, 9), None]
    df = spark.createDataFrame([(t,) for t in times], "ts TIMESTAMP")
    got = [r[0] for r in df.select(format_created_at(F.col("ts"))).collect()]
    assert got == ["2020-01-29 01:05:09", "2020-01-29 12:05:09", None]


def test_word_count_golden_pair(spark):
    lines = spark.createDataFrame([("hi how are you?",), ("how are you doing?",)], "value STRING")
    saved = format_word_counts(count_words(lines))
    got = {(r["word"], r["count"]) for r in parse_word_counts(saved).collect()}
    assert got == {("how", 2), ("are", 2), ("hi", 1), ("you", 1), ("you?", 1), ("doing?", 1)}
    assert {r["value"] for r in saved.collect()} >= {"(are,2)", "(you?,1)"}


def _status(seq, id_, created, name, text, tags, user_null=False, entities_null=False):
    user = None if user_null else {"screen_name": name}
    entities = None if entities_null else {"hashtags": None if tags is None else [None if t is ... else {"text": t} for t in tags]}
    ts = None if created is None else dt.datetime.fromisoformat(created)
    return (seq, id_, ts, dt.datetime(2020, 1, 30, 0, 0, seq), user, text, "en", entities)


# Statuses made up for the test: two batches with a redelivery, an edit, bad rows and odd tags.
FIRST = [
    _status(1, 1, "2020-01-29T13:05:09", "ann", "Hello, World! #Spark #data", ["Spark", "data"]),
    _status(2, 2, "2020-01-29T00:05:09", "Bob_1", "#spark #spark\r\nagain", ["spark", "spark"]),
    _status(3, 3, "2020-01-29T09:00:00", "cy", "no entity for #this", []),
    _status(4, 4, "2020-01-29T09:00:00", "cy", None, ["data"]),
    _status(5, 5, "2020-01-29T09:00:00", None, "x", ["data"], user_null=True),
    _status(6, 6, None, "cy", "x", ["data"]),
    _status(7, 7, "2020-01-29T09:00:00", "cy", "x", None, entities_null=True),
]
SECOND = [
    _status(8, 1, "2020-01-29T13:05:09", "ann", "Edited #data", ["data"]),
    _status(9, 9, "2019-01-01T23:59:59", "dee", "日本語 #日本", ["日本"]),
    _status(10, 10, "2020-01-29T09:00:00", "eli", "Comma", ["a,b", ""]),
    _status(11, 11, "2020-01-29T09:00:00", None, "x", ["data"]),
    _status(12, 12, "2020-01-29T09:00:00", "cy", "x", [None]),
    _status(2, 2, "2020-01-29T00:05:09", "Bob_1", "#spark #spark\r\nagain", ["spark", "spark"]),
]
WANT_POSTS = {
    ("1", "ann", "2020-01-29 01:05:09", "edited data", "data"),
    ("2", "Bob_1", "2020-01-29 12:05:09", "spark spark again", "spark,spark"),
    ("9", "dee", "2019-01-01 11:59:59", "", "日本"),
    ("10", "eli", "2020-01-29 09:00:00", "comma", "a,b,"),
}
WANT_TOTALS = {("Spark", 1), ("data", 2), ("spark", 2), ("日本", 1), ("a", 1), ("b", 1)}
WANT_REJECTS = {(3, "no_hashtags"), (4, "no_text"), (5, "malformed"), (6, "malformed"), (7, "malformed"), (11, "malformed"), (12, "malformed")}


def test_batch_rules_on_hand_written_statuses(spark):
    statuses = spark.createDataFrame(FIRST + SECOND, schemas.STATUSES)
    posts = statuses_to_posts(statuses)
    assert {tuple(r) for r in current_posts(posts).collect()} == WANT_POSTS
    assert {tuple(r) for r in hashtag_counts(posts).collect()} == WANT_TOTALS
    assert {(r["seq"], r["reason"]) for r in reject_malformed(statuses).collect()} == WANT_REJECTS


def _fail(batch_id: int) -> None:
    raise RuntimeError(f"injected failure after the writes of batch {batch_id}")


@pytest.mark.parametrize("fail_first", [False, True])
def test_ingest_stream_across_batches_and_restart(spark, fail_first):
    run = new_run_dir(spark, "test-ingest")
    landing = f"{run}/landing"
    spark.createDataFrame(FIRST, schemas.STATUSES).coalesce(1).write.parquet(f"{landing}/b1")
    stream = read_stream(spark, landing + "/*", schemas.STATUSES, max_files_per_trigger=1)
    once = {"availableNow": True}
    if fail_first:
        # The batch fails after both tables were written; the restart replays it.
        with pytest.raises(Exception):
            run_status_ingest(spark, stream, f"{run}/tables", f"{run}/cp", once, 0, on_batch=_fail)
    _, tables = run_status_ingest(spark, stream, f"{run}/tables", f"{run}/cp", once, 0)
    assert {tuple(r) for r in tables.totals().collect()} == {("Spark", 1), ("data", 1), ("spark", 2)}
    spark.createDataFrame(SECOND, schemas.STATUSES).coalesce(1).write.parquet(f"{landing}/b2")
    stream = read_stream(spark, landing + "/*", schemas.STATUSES, max_files_per_trigger=1)
    _, tables = run_status_ingest(spark, stream, f"{run}/tables", f"{run}/cp", once, 0)
    assert {tuple(r) for r in tables.posts().collect()} == WANT_POSTS
    assert {tuple(r) for r in tables.totals().collect()} == WANT_TOTALS
    assert {(r["seq"], r["reason"]) for r in tables.rejects().collect()} == WANT_REJECTS


def test_versions_differing_only_in_null_placement_are_distinct(spark):
    from tagstream.operators.posts import duplicate_deliveries_report

    when = dt.datetime(2026, 1, 1)
    # Made-up deliveries of one id whose versions differ only in where a null sits.
    rows = [
        (1, 7, when, when, {"screen_name": "a"}, None, "en", {"hashtags": [None, {"text": "x"}]}),
        (2, 7, when, when, {"screen_name": "a"}, "en", None, {"hashtags": [{"text": "x"}, None]}),
        (3, 7, when, when, {"screen_name": None}, "en", None, {"hashtags": [{"text": "x"}, None]}),
        (4, 7, when, when, None, "en", None, {"hashtags": [{"text": "x"}, None]}),
        (4, 7, when, when, None, "en", None, {"hashtags": [{"text": "x"}, None]}),
    ]
    got = duplicate_deliveries_report(spark.createDataFrame(rows, schemas.STATUSES)).collect()
    assert [tuple(r) for r in got] == [(7, 4, 4, 1, 4)]


def test_time_rendering_ignores_the_session_time_zone(spark):
    from tagstream.functions import utc_date
    from tagstream.sources.feed import parse_feed_time

    stamps = [dt.datetime(2026, 11, 1, 5, 30), dt.datetime(2026, 11, 1, 6, 30), dt.datetime(2024, 2, 29, 0, 5, 9)]
    micros = [int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) for t in stamps]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ["America/New_York", "Asia/Kolkata", "UTC"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(u,) for u in micros], "u LONG").select(F.timestamp_micros("u").alias("t"))
            parsed = spark.createDataFrame([("Sun Nov 01 05:30:00 +0000 2026",)], "s STRING").select(
                F.unix_micros(parse_feed_time(F.col("s")))
            )
            results.append(
                (
                    [tuple(r) for r in df.select(format_created_at(F.col("t")), utc_date(F.col("t"))).collect()],
                    parsed.first()[0],
                )
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]
    assert results[0][0][0] == ("2026-11-01 05:30:00", dt.date(2026, 11, 1))
    assert results[0][1] == micros[0]


def test_failure_between_the_two_writes_counts_once(spark, monkeypatch):
    from tagstream.sources.store import BatchTables

    run = new_run_dir(spark, "test-between")
    landing = f"{run}/landing"
    spark.createDataFrame(FIRST + SECOND, schemas.STATUSES).coalesce(1).write.parquet(f"{landing}/b1")
    stream = read_stream(spark, landing + "/*", schemas.STATUSES, max_files_per_trigger=1)
    original = BatchTables._write
    calls = []

    def fail_after_posts(self, df, path, stream_id, batch_id):
        original(self, df, path, stream_id, batch_id)
        calls.append(path)
        if len(calls) == 1:
            raise RuntimeError("injected failure after the posts write")

    monkeypatch.setattr(BatchTables, "_write", fail_after_posts)
    with pytest.raises(Exception):
        run_status_ingest(spark, stream, f"{run}/tables", f"{run}/cp", {"availableNow": True}, 0)
    _, tables = run_status_ingest(spark, stream, f"{run}/tables", f"{run}/cp", {"availableNow": True}, 0)
    assert {tuple(r) for r in tables.posts().collect()} == WANT_POSTS
    assert {tuple(r) for r in tables.totals().collect()} == WANT_TOTALS


def test_new_checkpoint_over_existing_tables_keeps_old_batches(spark):
    run = new_run_dir(spark, "test-new-checkpoint")
    once = {"availableNow": True}
    spark.createDataFrame(FIRST, schemas.STATUSES).coalesce(1).write.parquet(f"{run}/first")
    spark.createDataFrame(SECOND, schemas.STATUSES).coalesce(1).write.parquet(f"{run}/second")
    first = read_stream(spark, f"{run}/first", schemas.STATUSES)
    second = read_stream(spark, f"{run}/second", schemas.STATUSES)
    run_status_ingest(spark, first, f"{run}/tables", f"{run}/cp-a", once, 0)
    _, tables = run_status_ingest(spark, second, f"{run}/tables", f"{run}/cp-b", once, 0)
    assert {tuple(r) for r in tables.posts().collect()} == WANT_POSTS
    # The second stream delivers seq 2 again: a new checkpoint is a new stream,
    # so its delivery counts like any redelivery would.
    assert {tuple(r) for r in tables.totals().collect()} == (WANT_TOTALS - {("spark", 2)}) | {("spark", 4)}


def test_empty_batch_changes_nothing(spark):
    run = new_run_dir(spark, "test-empty")
    once = {"availableNow": True}
    spark.createDataFrame(FIRST + SECOND, schemas.STATUSES).coalesce(1).write.parquet(f"{run}/landing/b1")
    stream = read_stream(spark, f"{run}/landing/*", schemas.STATUSES, max_files_per_trigger=1)
    _, tables = run_status_ingest(spark, stream, f"{run}/tables", f"{run}/cp", once, 0)
    spark.createDataFrame([], schemas.STATUSES).coalesce(1).write.parquet(f"{run}/landing/b2")
    stream = read_stream(spark, f"{run}/landing/*", schemas.STATUSES, max_files_per_trigger=1)
    _, tables = run_status_ingest(spark, stream, f"{run}/tables", f"{run}/cp", once, 0)
    assert {tuple(r) for r in tables.posts().collect()} == WANT_POSTS
    assert {tuple(r) for r in tables.totals().collect()} == WANT_TOTALS


def test_ingest_prints_up_to_ten_posts_per_batch(spark, small, capsys):
    from tagstream.sources.tables import read_table_stream

    run = new_run_dir(spark, "test-preview")
    stream = read_table_stream(spark, small, "statuses")
    run_status_ingest(spark, stream, f"{run}/tables", f"{run}/cp", {"availableNow": True}, preview_rows=10)
    printed = capsys.readouterr().out
    assert "-- batch 0" in printed
    first_batch = printed.split("-- batch 0", 1)[1].split("-- batch", 1)[0]
    table_rows = [line for line in first_batch.splitlines() if line.startswith("|")]
    assert len(table_rows) == 1 + 10  # the header and ten posts


def test_feed_parse_marks_only_non_objects_unparsed(spark):
    from tagstream.sources.feed import parse_feed

    # Made-up feed payloads: broken, non-object and wrongly typed messages.
    payloads = [
        ('{"id": 5, "text": "a", "user": {"screen_name": "x"}}', True, 5, "a", "x"),
        ('{"id": "5", "text": "b"}', True, None, "b", None),
        ('{"id": 6, "user": "bob", "text": "c"}', True, 6, "c", None),
        ('{"delete": {"status": {"id": 1}}}', True, None, None, None),
        ("{}", True, None, None, None),
        ('[{"id": 5}]', False, None, None, None),
        ('{"id": 5, "text": "tr', False, None, None, None),
        ("not json", False, None, None, None),
        ("", False, None, None, None),
        (None, False, None, None, None),
        ("123", False, None, None, None),
    ]
    rows = [(i, dt.datetime(2026, 3, 2), p[0]) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, schemas.FEED_MESSAGES)
    got = {r["msg_offset"]: (r["parsed"], r["id"], r["text"], r["screen_name"]) for r in parse_feed(df).collect()}
    assert got == {i: p[1:] for i, p in enumerate(payloads)}


def test_feed_takes_only_one_object_and_only_strings(spark):
    from tagstream.sources.feed import parse_feed

    # Made-up payloads, most of them deliberately broken.
    payloads = {
        1: '{"id":5,"text":"t","lang":"en","user":{"screen_name":"u"},"entities":{"hashtags":[{"text":"a"},{"text":7},{"text":{}}]}}',
        2: '{"id":5,"text":123,"lang":{"a":1},"user":{"screen_name":4}}',
        3: '{"id":5} trailing',
        4: '{"id":5}{"id":6}',
        5: "{'id':5}",
        6: '{"id":5},{"id":6}',
        7: "[1]",
        8: None,
    }
    df = spark.createDataFrame([(k, None, v) for k, v in payloads.items()], "msg_offset long, arrived_at timestamp, payload string")
    got = {r["msg_offset"]: (r["parsed"], r["id"], r["text"], r["lang"], r["screen_name"], r["tags"]) for r in parse_feed(df).collect()}
    assert got[1] == (True, 5, "t", "en", "u", ["a", None, None])
    assert got[2] == (True, 5, None, None, None, None)
    assert all(got[i] == (False, None, None, None, None, None) for i in range(3, 9))


def test_word_counts_keep_unusual_line_ends(spark):
    lines = spark.createDataFrame([("a\u0085b c\u2028d",)], "value string")
    saved = text.format_word_counts(text.count_words(lines))
    assert {(r["word"], r["count"]) for r in text.parse_word_counts(saved).collect()} == {("a\u0085b", 1), ("c\u2028d", 1)}


def test_long_watch_lists(spark):
    terms = [f"term{i:05d}" for i in range(10_001)]
    df = spark.createDataFrame([("has TERM10000",), ("none",), (None,)], "text string")
    assert [r[0] for r in df.select(text.mentions_any(F.col("text"), terms)).collect()] == [True, False, False]
