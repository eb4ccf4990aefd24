"""Validation of status deliveries and their conversion into posts.

A delivery is one distinct ``seq``; a message that landed twice has two equal
rows with the same ``seq``. Checks run in a fixed order and the first failing
check gives the reason:

1. ``no_text``: the text is null (empty text passes);
2. ``malformed``: the creation time, the author, the author's name, the
   entities, the hashtag list, a hashtag element or its text is null;
3. ``no_hashtags``: the hashtag list is empty.

Accepted deliveries become posts of five strings (id, username, created_at,
content, hashtags); see :func:`statuses_to_posts`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions import (
    POSTS_TIME_PATTERN,
    format_created_at,
    has_null_tag,
    join_hashtags,
    normalize_text,
    tag_texts,
)

NO_TEXT = "no_text"
MALFORMED = "malformed"
NO_HASHTAGS = "no_hashtags"
ACCEPTED = "accepted"

POST_COLUMNS = ["seq", "id", "username", "created_at", "content", "hashtags"]


def reject_reason(
    text: Column | None = None,
    created_at: Column | None = None,
    user: Column | None = None,
    entities: Column | None = None,
) -> Column:
    """The first failing check of a status, or null when it is accepted.

    The arguments default to the status columns of the same names."""
    text = F.col("text") if text is None else text
    created_at = F.col("created_at") if created_at is None else created_at
    user = F.col("user") if user is None else user
    entities = F.col("entities") if entities is None else entities
    hashtags = entities.getField("hashtags")
    malformed = (
        created_at.isNull()
        | user.isNull()
        | user.getField("screen_name").isNull()
        | entities.isNull()
        | hashtags.isNull()
        | has_null_tag(entities)
    )
    return (
        F.when(text.isNull(), F.lit(NO_TEXT))
        .when(malformed, F.lit(MALFORMED))
        .when(F.size(hashtags) == 0, F.lit(NO_HASHTAGS))
    )


def is_accepted() -> Column:
    """True exactly when :func:`reject_reason` is null, written as a plain
    conjunction so its null checks reach the Parquet scan as pushed filters."""
    entities = F.col("entities")
    hashtags = entities.getField("hashtags")
    return (
        F.col("text").isNotNull()
        & F.col("created_at").isNotNull()
        & F.col("user").isNotNull()
        & F.col("user").getField("screen_name").isNotNull()
        & entities.isNotNull()
        & hashtags.isNotNull()
        & ~has_null_tag(entities)
        & (F.size(hashtags) > 0)
    )


def distinct_deliveries(df: DataFrame) -> DataFrame:
    """One row per delivery. Rows sharing a ``seq`` are equal in every column,
    so a distinct over the (already narrowed) columns is a distinct over ``seq``;
    it runs as a hash aggregate with a map-side partial step."""
    return df.distinct()


def post_fields(pattern: str = POSTS_TIME_PATTERN) -> list[Column]:
    """The post columns computed from a status row."""
    return [
        F.col("seq"),
        F.col("id").cast("string").alias("id"),
        F.col("user.screen_name").alias("username"),
        format_created_at(F.col("created_at"), pattern).alias("created_at"),
        normalize_text(F.col("text")).alias("content"),
        join_hashtags(F.col("entities")).alias("hashtags"),
    ]


def statuses_to_posts(
    statuses: DataFrame,
    extra: Sequence[str | Column] = (),
    dedupe: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Accepted deliveries as posts: one row per accepted ``seq``.

    ``extra`` adds columns of the status row (for example ``lang`` or
    ``received_at``; the raw creation time is available as ``created_ts``).
    ``columns`` narrows the result to ``seq`` and those columns before copies
    are removed, so a job that needs only the tags never reads, cleans or
    shuffles the text. A stream that already removed copies passes
    ``dedupe=False``."""
    extras = [F.col(e) if isinstance(e, str) else e for e in extra]
    accepted = statuses.where(is_accepted()).withColumn("created_ts", F.col("created_at"))
    posts = accepted.select(*post_fields(), *extras)
    if columns is not None:
        posts = posts.select("seq", *[c for c in columns if c != "seq"])
    return distinct_deliveries(posts) if dedupe else posts


def classify(statuses: DataFrame) -> DataFrame:
    """Statuses with an ``outcome`` column: ``accepted`` or the reject reason."""
    return statuses.withColumn("outcome", F.coalesce(reject_reason(), F.lit(ACCEPTED)))


def reject_malformed(statuses: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per rejected delivery with ``seq``, ``id`` and ``reason``."""
    rejects = statuses.select("seq", "id", reject_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return distinct_deliveries(rejects) if dedupe else rejects


def filter_has_text(statuses: DataFrame) -> DataFrame:
    """Deliveries whose text is not null (empty and blank text pass)."""
    return distinct_deliveries(
        statuses.where(F.col("text").isNotNull()).select("seq", "id", "text")
    )


def filter_has_hashtags(statuses: DataFrame) -> DataFrame:
    """Deliveries with at least one hashtag entity, whatever its text, and the
    number of entities. ``#word`` in the text alone does not count."""
    hashtags = F.col("entities.hashtags")
    kept = statuses.where(
        F.col("entities").isNotNull() & hashtags.isNotNull() & (F.size(hashtags) > 0)
    )
    return distinct_deliveries(kept.select("seq", "id", F.size(hashtags).alias("n_tags")))


def flatten_status(statuses: DataFrame) -> DataFrame:
    """Every delivery on flat columns: string id, author name, event time, raw
    text and the tag texts (null when the entities or the list are null)."""
    return distinct_deliveries(
        statuses.select(
            "seq",
            F.col("id").cast("string").alias("id"),
            F.col("user.screen_name").alias("username"),
            "created_at",
            "text",
            tag_texts(F.col("entities")).alias("tags"),
        )
    )


def created_text(statuses: DataFrame, pattern: str = POSTS_TIME_PATTERN) -> DataFrame:
    """Every delivery's creation time rendered as UTC text with ``pattern``."""
    return distinct_deliveries(
        statuses.select("seq", format_created_at(F.col("created_at"), pattern).alias("created_text"))
    )


def cleaned_content(statuses: DataFrame) -> DataFrame:
    """Every delivery's cleaned text, as the posts table stores it."""
    return distinct_deliveries(
        statuses.select("seq", normalize_text(F.col("text")).alias("content"))
    )


def joined_hashtags(statuses: DataFrame) -> DataFrame:
    """Every delivery's tag texts joined by commas."""
    return distinct_deliveries(
        statuses.select("seq", join_hashtags(F.col("entities")).alias("hashtags"))
    )


def outcome_counts(statuses: DataFrame) -> DataFrame:
    """Deliveries per validation outcome (``accepted`` or a reject reason)."""
    outcomes = distinct_deliveries(classify(statuses).select("seq", "outcome"))
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("deliveries"))
