"""Table, text, feed and stream jobs equal their reference SQL."""

from __future__ import annotations

import pytest

from tagstream.plans import batch, network, streams, tables, text
from tagstream.plans.sql_parts import CURRENT, DELIVERIES
from tests.conftest import assert_same_rows, duck

CURRENT_POSTS_SQL = f"WITH {CURRENT} SELECT id, username, created_at, content, hashtags FROM cur"

PAIRS = {
    "posts_sql_scan": (tables.posts_sql_scan, tables.POSTS_SQL_SCAN_SQL),
    "ensure_tables": (tables.ensure_tables, tables.POSTS_SQL_SCAN_SQL),
    "posts_with_tag_sql": (tables.posts_with_tag_sql, tables.POSTS_WITH_TAG_SQL_SQL),
    "rebuild_posts_table": (tables.rebuild_posts_table, CURRENT_POSTS_SQL),
    "compact_posts_partitions": (tables.compact_posts_partitions, CURRENT_POSTS_SQL),
    "hashtag_totals_resume": (tables.hashtag_totals_resume, tables.HASHTAG_TOTALS_RESUME_SQL),
    "hashtag_totals_table": (tables.hashtag_totals_table, batch.HASHTAG_COUNTS_SQL),
    "keyword_filter_job": (text.keyword_filter_job, text.KEYWORD_FILTER_JOB_SQL),
    "keyword_hits_per_term": (text.keyword_hits_per_term, text.KEYWORD_HITS_PER_TERM_SQL),
    "keyword_hashtag_counts": (text.keyword_hashtag_counts, text.KEYWORD_HASHTAG_COUNTS_SQL),
    "word_counts": (text.word_counts, text.WORD_COUNTS_SQL),
    "feed_json_parse": (text.feed_json_parse, text.FEED_JSON_PARSE_SQL),
    "feed_hashtag_counts": (text.feed_hashtag_counts, text.FEED_HASHTAG_COUNTS_SQL),
    "status_stream_ingest": (streams.status_stream_ingest, CURRENT_POSTS_SQL),
    "running_hashtag_totals": (streams.running_hashtag_totals, batch.HASHTAG_COUNTS_SQL),
    "stream_dedup_deliveries": (
        streams.stream_dedup_deliveries,
        f"WITH {DELIVERIES} SELECT seq, id, created_at, received_at, \"user\", text, lang, entities FROM deliveries",
    ),
    "stream_keyword_alerts": (streams.stream_keyword_alerts, text.KEYWORD_FILTER_JOB_SQL),
    "stream_word_counts": (streams.stream_word_counts, text.WORD_COUNTS_SQL),
    "stream_trending_sliding_windows": (
        streams.stream_trending_sliding_windows,
        streams.STREAM_TRENDING_SLIDING_WINDOWS_SQL,
    ),
    "stream_user_sessions": (streams.stream_user_sessions, streams.STREAM_USER_SESSIONS_SQL),
    "stream_feed_quarantine": (streams.stream_feed_quarantine, text.STREAM_FEED_QUARANTINE_SQL),
    "json_feed_ingest": (streams.json_feed_ingest, text.JSON_FEED_INGEST_SQL),
    "labelled_posts_load": (tables.labelled_posts_load, tables.LABELLED_POSTS_LOAD_SQL),
    "posts_table_audit": (tables.posts_table_audit, tables.POSTS_TABLE_AUDIT_SQL),
    "compact_totals_partitions": (tables.compact_totals_partitions, batch.HASHTAG_COUNTS_SQL),
    "stream_ingest_onto_stored": (streams.stream_ingest_onto_stored, tables.HASHTAG_TOTALS_RESUME_SQL),
    "stream_restart_totals": (streams.stream_restart_totals, streams.STREAM_RESTART_TOTALS_SQL),
    "feed_takedowns": (streams.feed_takedowns, text.FEED_TAKEDOWNS_SQL),
    "keyword_alerts_per_hour": (text.keyword_alerts_per_hour, text.KEYWORD_ALERTS_PER_HOUR_SQL),
    "repost_spread": (network.repost_spread, network.REPOST_SPREAD_SQL),
    "mention_network": (network.mention_network, network.MENTION_NETWORK_SQL),
    "posts_upsert_into_stored": (tables.posts_upsert_into_stored, tables.POSTS_UPSERT_INTO_STORED_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("tables_dir", ["small", "odd"])
def test_matches_reference_sql(spark, request, tables_dir, name):
    root = request.getfixturevalue(tables_dir)
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, root), duck(root), sql)


def test_upsert_keeps_stored_rows_and_replaces_new_ids(spark, small):
    merged = tables.posts_upsert_into_stored(spark, small)
    con = duck(small)
    want = con.execute(
        f"""WITH {CURRENT}
        SELECT id, username, created_at, content, hashtags FROM stored_posts WHERE id NOT IN (SELECT id FROM cur)
        UNION ALL SELECT id, username, created_at, content, hashtags FROM cur"""
    ).fetchall()
    got = merged.collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert merged.select("id").distinct().count() == merged.count()
