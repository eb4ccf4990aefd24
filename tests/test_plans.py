"""Physical plans: no Python evaluation anywhere, and the flagship count reads
only the columns it needs, pushes its null checks into the scan and shuffles
twice (copies, then tags after a map-side partial count)."""

from __future__ import annotations

import pytest

from tagstream.plans import batch, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "hashtag_counts",
        "latest_post_per_id",
        "statuses_to_posts",
        "reject_malformed",
        "top_hashtags",
        "hashtag_counts_hourly",
        "hashtag_cooccurrence",
        "post_word_counts",
        "hashtag_top_words",
        "arrivals_per_interval",
    ],
)
def test_no_python_evaluation(spark, small, name):
    plan = _plan(getattr(batch, name)(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_flagship_plan_shape(spark, small):
    df = batch.hashtag_counts(spark, small)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert formatted.count("Exchange") >= 2 and "Exchange (5)" in formatted and "Exchange (9)" in formatted
    assert "PushedFilters: [IsNotNull(text), IsNotNull(created_at)" in formatted
    read_schema = [line for line in formatted.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("lang", "received_at", "id:"):
        assert unused not in read_schema
    assert "partial_count" in formatted
    assert "SortAggregate" not in formatted


@pytest.mark.parametrize("job", [batch.content_length_by_lang, text.keyword_hits_per_term])
def test_texts_are_not_shuffled(spark, small, job):
    exchanges = [line for line in _plan(job(spark, small)).splitlines() if "Exchange hashpartitioning(" in line]
    assert any("seq#" in line for line in exchanges)
    assert not any("text#" in line or "content#" in line for line in exchanges)
