"""Every batch job equals its reference SQL, on the small tables and on the odd
tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from tagstream.plans import batch
from tests.conftest import assert_same_rows, duck

PAIRS = {
    name: (getattr(batch, name), getattr(batch, f"{name.upper()}_SQL"))
    for name in [
        "hashtag_counts",
        "latest_post_per_id",
        "statuses_to_posts",
        "reject_malformed",
        "reject_reason_counts",
        "filter_has_text",
        "filter_has_hashtags",
        "flatten_status",
        "format_created_at",
        "normalize_text",
        "join_hashtags",
        "explode_hashtags",
        "top_hashtags",
        "hashtag_counts_by_lang",
        "hashtag_counts_hourly",
        "hashtag_trend_delta",
        "hashtag_running_totals_hourly",
        "hashtag_bursts",
        "tag_daily_rank",
        "hashtag_case_variants",
        "new_tags_vs_stored",
        "hashtag_distinct_users",
        "hashtag_first_last_seen",
        "user_post_counts",
        "top_posters",
        "author_first_seen",
        "author_retention",
        "hashtag_cooccurrence",
        "latest_post_per_user",
        "posts_as_of_seq",
        "posts_changed_since",
        "post_edit_history",
        "duplicate_deliveries_report",
        "late_status_report",
        "exact_duplicate_contents",
        "content_length_by_lang",
        "post_word_counts",
        "hashtag_top_words",
        "arrivals_per_interval",
    ]
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_matches_reference_sql(spark, request, tables, name):
    root = request.getfixturevalue(tables)
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, root), duck(root), sql)
