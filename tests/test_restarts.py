"""Streams over several batches, with failures, restarts and compactions in between."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from tagstream import schemas
from tagstream.operators.hashtags import hashtag_counts
from tagstream.operators.validation import statuses_to_posts
from tagstream.plans import batch, tables, text
from tagstream.session import new_run_dir
from tagstream.sources import store
from tagstream.sources.tables import read_statuses, read_table
from tagstream.sources.totals import TotalsTable, write_totals_loads
from tagstream.streaming import jobs
from tagstream.streaming.ingest import read_quarantine, run_feed_ingest, run_status_ingest
from tests.conftest import duck, spark_rows, sql_rows

ONCE = {"availableNow": True}
IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


class Stopped(Exception):
    """Raised by a test to end a stream between two steps."""


def _stop(batch_id: int) -> None:
    raise Stopped(batch_id)



def test_streams_keep_state_on_disk_in_any_session(spark, small):
    plain = spark.newSession()
    setting = "spark.sql.streaming.stateStore.providerClass"
    plain.conf.set(setting, IN_MEMORY)
    run = new_run_dir(plain, "state")
    stream = plain.readStream.schema(schemas.STATUSES).option("pathGlobFilter", "statuses.parquet").parquet(small)
    jobs.run_updates(jobs.running_hashtag_totals(stream), f"{run}/updates", f"{run}/cp", ONCE)
    folder = run.removeprefix("file:")
    with open(f"{folder}/cp/offsets/0") as offsets:
        conf = json.loads(offsets.read().splitlines()[1])["conf"]
    assert conf[setting].endswith("RocksDBStateStoreProvider")
    assert glob.glob(f"{folder}/cp/state/0/0/*.zip") or glob.glob(f"{folder}/cp/state/0/0/*.changelog")
    assert plain.conf.get(setting) == IN_MEMORY


def test_streams_count_their_keys_only_on_request_and_go_on_either_way(spark, small):
    session = spark.newSession()
    setting = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    run = new_run_dir(session, "keys")
    statuses = read_table(session, small, "statuses")
    keys = []
    for part, asked in enumerate(["true", None, "true"]):
        if asked:
            session.conf.set(setting, asked)
        # All parts so far land again: only the state tells that they came before.
        statuses.where(F.col("seq") % 3 <= part).coalesce(1).write.mode("append").parquet(f"{run}/in")
        stream = session.readStream.schema(schemas.STATUSES).parquet(f"{run}/in")
        query, found = run_status_ingest(session, stream, f"{run}/tables", f"{run}/cp", ONCE, 0)
        keys.append(query.lastProgress.stateOperators[0].numRowsTotal)
        assert session.conf.get(setting, None) == asked
        session.conf.unset(setting)
    total = statuses.select("seq").distinct().count()
    assert 0 < keys[0] < total and keys[1] <= 0 and keys[2] == total
    assert spark_rows(found.totals()) == sql_rows(duck(small), batch.HASHTAG_COUNTS_SQL)


# Made-up feed messages: posts of two versions, and notices before, between and after them.
def _post(status: int, word: str) -> str:
    return json.dumps(
        {
            "id": status,
            "created_at": "Mon Mar 02 00:00:46 +0000 2026",
            "text": word,
            "user": {"screen_name": "ann"},
            "entities": {"hashtags": [{"text": word}]},
        }
    )


def _notice(status) -> str:
    return json.dumps({"delete": {"status": {"id": status}}})


FEED = [
    [_post(1, "early"), _notice(2), _post(3, "stays"), _notice("4")],
    [_post(2, "late"), _post(4, "kept"), _notice(1), _notice(99)],
    [_post(1, "edited"), _post(3, "again"), _notice(2), _notice(5.5)],
]


@pytest.mark.parametrize("stored", [False, True])
def test_takedowns_hold_before_and_after_their_posts(spark, stored):
    run = new_run_dir(spark, "takedowns")
    known = {}
    if stored:  # an earlier run left a post that is taken down now, and an id that was
        rows = [("99", "bob", "t", "old", "x"), ("98", "bob", "t", "old", "x")]
        known["stored_posts"] = spark.createDataFrame(rows, schemas.POSTS)
        known["stored_takedowns"] = spark.createDataFrame([("3",)], "id string")
    for number, messages in enumerate(FEED):
        rows = [(10 * number + i, dt.datetime(2026, 3, 2), m) for i, m in enumerate(messages)]
        spark.createDataFrame(rows, schemas.FEED_MESSAGES).coalesce(1).write.mode("append").parquet(f"{run}/in")
        stream = spark.readStream.schema(schemas.FEED_MESSAGES).parquet(f"{run}/in")
        if number == 1:  # the batch fails once its tables are written, and is written again
            with pytest.raises(Exception, match="Stopped"):
                run_feed_ingest(spark, stream, f"{run}/t", f"{run}/cp", ONCE, on_batch=_stop, take_down=True, **known)
        _, found = run_feed_ingest(spark, stream, f"{run}/t", f"{run}/cp", ONCE, take_down=True, **known)
    want = {("4", "kept")} | ({("98", "old")} if stored else {("3", "again")})
    assert {(r["id"], r["content"]) for r in found.posts().collect()} == want
    assert {r["id"] for r in found.takedowns().collect()} == {"1", "2", "99"} | ({"3"} if stored else set())
    # Only a whole number names a status; other such messages are rejects as before.
    assert {r["msg_offset"] for r in read_quarantine(spark, f"{run}/t").collect()} == {3, 23}
    compacted = store.compact_posts(spark, found, f"posts_takedowns_{stored}", f"{run}/compacted")
    assert {r["id"] for r in compacted.collect()} == {i for i, _ in want}


def test_feed_ingest_over_batches_with_a_failure(spark, odd):
    run = new_run_dir(spark, "feed")
    messages = read_table(spark, odd, "feed_messages")
    for third in range(3):
        messages.where(F.col("msg_offset") % 3 == third).coalesce(1).write.mode("append").parquet(f"{run}/in")
        stream = spark.readStream.schema(schemas.FEED_MESSAGES).parquet(f"{run}/in")
        if third == 1:
            with pytest.raises(Exception, match="Stopped"):
                run_feed_ingest(spark, stream, f"{run}/t", f"{run}/cp", ONCE, on_batch=_stop)
        _, found = run_feed_ingest(spark, stream, f"{run}/t", f"{run}/cp", ONCE)
    con = duck(odd)
    assert spark_rows(found.posts()) == sql_rows(con, text.JSON_FEED_INGEST_SQL)
    assert spark_rows(found.totals()) == sql_rows(con, text.FEED_HASHTAG_COUNTS_SQL)
    assert spark_rows(read_quarantine(spark, f"{run}/t")) == sql_rows(con, text.STREAM_FEED_QUARANTINE_SQL)


def test_totals_are_the_same_however_often_they_are_compacted(spark, small):
    run = new_run_dir(spark, "fold")
    posts = statuses_to_posts(read_statuses(spark, small), ["seq"], columns=("hashtags", "seq"))
    parts = [posts.where(F.col("seq") % 3 == i) for i in range(3)]
    start = spark.createDataFrame([("stored only", "5000000000")], schemas.STORED_TAG_COUNTS)
    table = TotalsTable(spark, "totals_fold", f"{run}/table", f"{run}/loads", start=start)
    assert spark_rows(table.totals()) == {("stored only", 5_000_000_000): 1}
    for step, load in enumerate([0, 1, 0, 2, 2]):  # two loads come again, one after its compaction
        write_totals_loads(parts[load], table.loads, F.lit(f"load-{load}"))
        before = spark_rows(table.totals())
        if step % 2:
            assert spark_rows(table.compact()) == before == spark_rows(table.totals())
    for _ in range(2):
        assert spark_rows(table.compact()) == spark_rows(hashtag_counts(posts)) + spark_rows(start.select("tag", F.col("count").cast("long")))
    tags = spark.table("totals_fold").select("tag")
    assert tags.count() == tags.distinct().count()


def test_compaction_between_writing_and_finishing_a_batch(spark, small):
    run = new_run_dir(spark, "unfinished")
    statuses = read_table(spark, small, "statuses")
    for half, folder in enumerate(["a", "b"]):  # the stream goes on in a new folder
        statuses.where(F.col("seq") % 2 == half).coalesce(1).write.mode("append").parquet(f"{run}/in")
        stream = spark.readStream.schema(statuses.schema).parquet(f"{run}/in")
        with pytest.raises(Exception, match="Stopped"):
            run_status_ingest(spark, stream, f"{run}/{folder}", f"{run}/cp", ONCE, 0, on_batch=_stop)
        found = store.BatchTables(spark, f"{run}/{folder}")
        store.compact_totals(spark, found, "totals_unfinished", f"{run}/totals")
        _, found = run_status_ingest(spark, stream, f"{run}/{'b' if half == 0 else folder}", f"{run}/cp", ONCE, 0)
        last = store.compact_totals(spark, found, "totals_unfinished", f"{run}/totals")
    assert spark_rows(last) == spark_rows(hashtag_counts(statuses_to_posts(read_statuses(spark, small))))


def test_watermark_drops_a_late_row(spark):
    run = new_run_dir(spark, "late")
    tag = {"hashtags": [{"text": "tag"}]}

    def land(seq: int, minute: int) -> None:
        at = dt.datetime(2026, 3, 2, minute // 60, minute % 60)
        row = {"seq": seq, "id": seq, "created_at": at, "received_at": at, "user": {"screen_name": "ann"}, "text": "t", "entities": tag}
        spark.createDataFrame([row], schemas.STATUSES).coalesce(1).write.mode("append").parquet(f"{run}/in")
        stream = jobs.windowed_counts_with_watermark(spark.readStream.schema(schemas.STATUSES).parquet(f"{run}/in"))
        jobs.run_append(stream, f"{run}/out", f"{run}/cp", ONCE)

    for seq, minute in enumerate([5, 60, 6, 55, 120]):  # minute 6 comes after its window has closed
        land(seq, minute)
    windows = {r["window_start"].minute + 60 * r["window_start"].hour: r["count"] for r in spark.read.parquet(f"{run}/out").collect()}
    assert windows == {0: 1, 50: 1, 60: 1}


def test_audit_of_a_rebuilt_table_finds_nothing(spark, small):
    from tagstream.operators.posts import audit_posts

    rebuilt = tables.rebuild_posts_table(spark, small)
    assert rebuilt.count() and audit_posts(rebuilt, rebuilt).isEmpty()
