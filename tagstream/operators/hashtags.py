"""Hashtag occurrences and the aggregates built on them.

An occurrence is one non-empty comma-separated piece of an accepted post's
joined hashtags. Counts are taken over deliveries, before any deduplication by
id: a redelivered or edited post counts again, and a tag repeated within a post
counts each time. Tags are compared exactly (case and accents matter).

Aggregations group by tag after a map-side partial aggregate, so a hot tag
that carries a large share of all rows costs one pre-aggregated row per input
partition in the shuffle instead of one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions import (
    distinct_tag_pieces,
    hour_start,
    tag_pieces,
    utc_date,
)


def explode_hashtags(posts: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per tag occurrence: the ``keep`` columns, ``pos`` (1-based among
    the kept pieces of that post) and ``tag``."""
    return posts.select(
        *keep, F.posexplode(tag_pieces(F.col("hashtags"))).alias("pos", "tag")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def occurrences(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per tag occurrence with the ``keep`` columns and ``tag``."""
    return posts.select(*keep, F.explode(tag_pieces(F.col("hashtags"))).alias("tag"))


def count_tags(occ: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per ``by`` columns and tag."""
    return occ.groupBy(*by, "tag").agg(F.count(F.lit(1)).alias("count"))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """``tag, count``: occurrences per exact tag."""
    return count_tags(occurrences(posts))


def top_ranked(df: DataFrame, value: str, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the greatest ``value``, ties by ``key`` ascending,
    numbered ``rank`` 1..n. A global top-k: each partition keeps its own top
    ``n`` before a single small merge."""
    ordered = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)
    window = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return ordered.select(F.row_number().over(window).cast("int").alias("rank"), key, value)


def top_hashtags(posts: DataFrame, n: int = 10) -> DataFrame:
    """``rank, tag, count`` for the ``n`` most used tags, ties by tag."""
    return top_ranked(hashtag_counts(posts), "count", "tag", n)


def hashtag_counts_by_lang(posts: DataFrame) -> DataFrame:
    """``lang, tag, count``; a null language is its own group. ``posts`` must
    carry ``lang``."""
    return count_tags(occurrences(posts, ("lang",)), ("lang",))


def hashtag_counts_hourly(posts: DataFrame) -> DataFrame:
    """``hour_start, tag, count`` by the UTC hour of creation. ``posts`` must
    carry the raw creation time as ``created_ts``."""
    occ = occurrences(posts.withColumn("hour_start", hour_start(F.col("created_ts"))), ("hour_start",))
    return count_tags(occ, ("hour_start",))


def hashtag_trend_delta(hourly: DataFrame) -> DataFrame:
    """For every (hour, tag) with a count: the count in the hour just before
    (0 if none) and the change. A self-join on (tag, hour) rather than a window,
    so a hot tag's hours are spread over the join's partitions."""
    prev = hourly.select(
        "tag",
        (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
        F.col("count").alias("prev_count"),
    )
    joined = hourly.join(prev, ["hour_start", "tag"], "left")
    prev_count = F.coalesce(F.col("prev_count"), F.lit(0)).cast("long")
    return joined.select(
        "hour_start",
        "tag",
        "count",
        prev_count.alias("prev_count"),
        (F.col("count") - prev_count).alias("delta"),
    )


def tag_daily_rank(posts: DataFrame, top: int = 10) -> DataFrame:
    """``day, tag, count, rank``: dense rank of tags by count within each UTC
    day of creation, keeping ranks up to ``top``. ``posts`` must carry
    ``created_ts``.

    A dense rank depends only on the distinct counts of the day, so the
    ranking window runs over distinct (day, count) pairs, far fewer than the
    day's tags, and the kept pairs are joined back to the (day, tag) counts."""
    daily = count_tags(
        occurrences(posts.withColumn("day", utc_date(F.col("created_ts"))), ("day",)), ("day",)
    )
    window = Window.partitionBy("day").orderBy(F.col("count").desc())
    ranks = (
        daily.select("day", "count")
        .distinct()
        .withColumn("rank", F.dense_rank().over(window).cast("int"))
        .where(F.col("rank") <= top)
    )
    return daily.join(ranks, ["day", "count"]).select("day", "tag", "count", "rank")


def hashtag_bursts(
    hourly: DataFrame, factor: float = 3.0, min_count: int = 5, trailing_hours: int = 24
) -> DataFrame:
    """Hours in which a tag's use jumps: ``hour_start, tag, count,
    trailing_avg`` where ``count`` is at least ``min_count`` and at least
    ``factor`` times the tag's average per hour over the ``trailing_hours``
    hours before (hours without use count as zero). The range window runs per
    tag over hourly rows, at most one per hour of the span."""
    seconds = F.unix_seconds(F.col("hour_start"))
    trailing = (
        Window.partitionBy("tag")
        .orderBy(seconds)
        .rangeBetween(-trailing_hours * 3600, -3600)
    )
    with_avg = hourly.withColumn(
        "trailing_avg",
        (F.coalesce(F.sum("count").over(trailing), F.lit(0)) / F.lit(float(trailing_hours))).cast("double"),
    )
    return with_avg.where(
        (F.col("count") >= F.lit(min_count)) & (F.col("count") >= F.lit(factor) * F.col("trailing_avg"))
    ).select("hour_start", "tag", "count", "trailing_avg")


def hashtag_running_totals_hourly(posts: DataFrame) -> DataFrame:
    """``hour_start, tag, added, total`` by the UTC hour of arrival: occurrences
    in the hour and all-time total up to it. ``posts`` must carry
    ``received_at``. The running sum runs per tag over hourly rows, at most one
    per hour of the span."""
    hourly = count_tags(
        occurrences(posts.withColumn("hour_start", hour_start(F.col("received_at"))), ("hour_start",)),
        ("hour_start",),
    ).withColumnRenamed("count", "added")
    window = Window.partitionBy("tag").orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return hourly.withColumn("total", F.sum("added").over(window))


def hashtag_case_variants(counts: DataFrame) -> DataFrame:
    """Tags that differ only in letter case: ``folded, tag, count, variants``
    for every exact tag whose lower-case form is shared by another tag."""
    folded = counts.withColumn("folded", F.lower(F.col("tag")))
    groups = (
        folded.groupBy("folded")
        .agg(F.count(F.lit(1)).cast("int").alias("variants"))
        .where(F.col("variants") >= 2)
    )
    return folded.join(groups, "folded").select("folded", "tag", "count", "variants")


def new_tags_vs_stored(counts: DataFrame, stored_tag_counts: DataFrame) -> DataFrame:
    """Tags of ``counts`` that the stored counters do not hold (exact match)."""
    return counts.join(stored_tag_counts.select("tag"), "tag", "left_anti")


def hashtag_distinct_users(posts: DataFrame) -> DataFrame:
    """``tag, users, ids``: distinct authors and distinct status ids per tag.

    Spark plans the two distinct counts as one expand-and-aggregate: the first
    shuffle is keyed by (tag, value), so a hot tag is spread over many tasks,
    and only pre-counted rows meet per tag."""
    occ = occurrences(posts, ("username", "id"))
    return occ.groupBy("tag").agg(
        F.count_distinct("username").alias("users"), F.count_distinct("id").alias("ids")
    )


def hashtag_first_last_seen(posts: DataFrame) -> DataFrame:
    """First and last creation time and first and last arrival ``seq`` per tag."""
    occ = occurrences(posts, ("created_ts", "seq"))
    return occ.groupBy("tag").agg(
        F.min("created_ts").alias("first_created"),
        F.max("created_ts").alias("last_created"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def user_post_counts(posts: DataFrame) -> DataFrame:
    """Per exact username: accepted deliveries, distinct ids and tag occurrences,
    in one aggregation."""
    per_post = posts.select("username", "id", F.size(tag_pieces(F.col("hashtags"))).alias("n_tags"))
    return per_post.groupBy("username").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("id").alias("ids"),
        F.sum("n_tags").cast("long").alias("tag_occurrences"),
    )


def author_first_seen(posts: DataFrame) -> DataFrame:
    """Per exact username: first and last arrival, accepted deliveries, and the
    first tag of the author's first delivery (null when it has no non-empty
    piece). ``posts`` must carry ``received_at``. One aggregation with a
    map-side partial step, so a hot author costs one row per partition."""
    first_piece = F.try_element_at(tag_pieces(F.col("hashtags")), F.lit(1))
    return posts.groupBy("username").agg(
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by(first_piece, F.col("seq")).alias("first_tag"),
    )


def author_retention(posts: DataFrame) -> DataFrame:
    """``cohort_day, days_after, authors, cohort_size``: of the authors who first posted
    on ``cohort_day``, how many posted ``days_after`` days later. ``posts`` must carry
    ``created_ts``; days are UTC dates, and days on which none posted have no row.

    An author is one row with the set of their days, built map-side first, so it is no
    longer than the calendar however much they post; copies change nothing."""
    active = posts.groupBy("username").agg(F.collect_set(utc_date(F.col("created_ts"))).alias("days"))
    visits = active.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    after = F.datediff("day", "cohort_day").alias("days_after")
    counts = visits.groupBy("cohort_day", after).agg(F.count(F.lit(1)).alias("authors"))
    on_first = F.max(F.when(F.col("days_after") == 0, F.col("authors")))
    return counts.withColumn("cohort_size", on_first.over(Window.partitionBy("cohort_day")))


def top_posters(posts: DataFrame, n: int = 20) -> DataFrame:
    """``rank, username, deliveries`` for the ``n`` authors with most deliveries."""
    per_user = posts.groupBy("username").agg(F.count(F.lit(1)).alias("deliveries"))
    return top_ranked(per_user, "deliveries", "username", n)


def hashtag_pairs(current_posts: DataFrame) -> DataFrame:
    """``tag_a, tag_b, posts``: per unordered pair of different tags, the current
    posts carrying both. Pairs come from each post's own distinct tags, so the
    work per post is bounded by that post's tag list, never by a group."""
    tags = current_posts.select(
        "id", F.array_sort(distinct_tag_pieces(F.col("hashtags"))).alias("tags")
    ).where(F.size("tags") >= 2)
    a = tags.select("id", "tags", F.posexplode("tags").alias("i", "tag_a"))
    pairs = a.select(
        "id",
        "tag_a",
        F.explode(F.slice(F.col("tags"), F.col("i") + 2, F.size("tags"))).alias("tag_b"),
    )
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))
