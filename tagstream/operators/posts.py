"""Operators over posts: the keyed table's view of them, their history and
their content.

The posts table holds, per status id, the post of the accepted delivery that
arrived last (greatest ``seq``), whatever its creation time says. Rejected
deliveries never replace an accepted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions import (
    content_words,
    distinct_tag_pieces,
    seconds_between,
)
from tagstream.operators.hashtags import top_ranked
from tagstream.operators.validation import distinct_deliveries

POST_VALUES = ["username", "created_at", "content", "hashtags"]


def latest_by(df: DataFrame, key: str, order: str, values: list[str]) -> DataFrame:
    """For each ``key``, the ``values`` of the row with the greatest ``order``.

    ``max_by`` over a struct aggregates partially before the shuffle, so each
    partition sends at most one row per key."""
    winner = F.max_by(F.struct(order, *values), F.col(order)).alias("w")
    return df.groupBy(key).agg(winner).select(key, *[F.col(f"w.{c}").alias(c) for c in [order, *values]])


def latest_post_per_id(posts: DataFrame) -> DataFrame:
    """``id, seq`` and the four values of each id's last-arrived post."""
    return latest_by(posts, "id", "seq", POST_VALUES)


def current_posts(posts: DataFrame, values: list[str] | None = None) -> DataFrame:
    """The posts table: one row per id with its five string fields, or with
    only the ``values`` a job needs (they are the values of the same winning
    delivery, so narrowing changes nothing but the bytes moved)."""
    values = POST_VALUES if values is None else values
    return latest_by(posts, "id", "seq", values).select("id", *values)


def latest_post_per_user(posts: DataFrame) -> DataFrame:
    """``username, seq, id, content, hashtags`` of each author's last delivery."""
    return latest_by(posts, "username", "seq", ["id", "content", "hashtags"])


def posts_as_of_seq(posts: DataFrame, as_of_seq: int) -> DataFrame:
    """The posts table as it stood after arrival ``as_of_seq``."""
    return current_posts(posts.where(F.col("seq") <= F.lit(as_of_seq)))


def posts_changed_since(posts: DataFrame, since_seq: int) -> DataFrame:
    """Rows of the posts table inserted or changed after arrival ``since_seq``.

    One aggregation per id finds both states: the post of the greatest
    ``seq`` overall and the post of the greatest ``seq`` up to ``since_seq``
    (``max_by`` skips rows whose ordering value is null). Ids with no delivery
    after ``since_seq`` cannot have changed and are dropped."""
    values = F.struct(*POST_VALUES)
    old_order = F.when(F.col("seq") <= F.lit(since_seq), F.col("seq"))
    per_id = posts.groupBy("id").agg(
        F.max("seq").alias("last_seq"),
        F.max_by(values, F.col("seq")).alias("new"),
        F.max_by(values, old_order).alias("old"),
    )
    changed = per_id.where(
        (F.col("last_seq") > F.lit(since_seq)) & ~F.col("new").eqNullSafe(F.col("old"))
    )
    change = F.when(F.col("old").isNull(), F.lit("insert")).otherwise(F.lit("update"))
    return changed.select("id", change.alias("change"), *[F.col(f"new.{c}").alias(c) for c in POST_VALUES])


def midpoint_seq(statuses: DataFrame) -> int:
    """floor((min seq + max seq) / 2), the default arrival point of the
    incremental-copy queries; one aggregate row comes back to the driver. Without
    statuses it is 0."""
    row = statuses.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    return 0 if row["lo"] is None else (row["lo"] + row["hi"]) // 2


def audit_posts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """``id, state, fields`` for every id at which two posts tables differ: ``missing`` from
    ``stored``, ``extra`` in it, or ``different``, with the names of the columns that differ.

    Values are compared exactly, nulls being equal. Each table is read once and meets the
    other in one join on id."""
    old = stored.select("id", F.struct(*POST_VALUES).alias("old"))
    new = expected.select("id", F.struct(*POST_VALUES).alias("new"))
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in POST_VALUES]
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    fields = F.when(both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    state = F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "extra").otherwise("different")
    found = old.join(new, "id", "full_outer").select("id", state.alias("state"), fields.alias("fields"))
    return found.where((F.col("state") != "different") | (F.size("fields") > 0))


def post_edit_history(posts: DataFrame, slice_size: int = 1_000_000) -> DataFrame:
    """Every accepted version of the ids whose (content, hashtags) changed.

    An id has more than one distinct (content, hashtags) pair exactly when
    some delivery differs from the one before it. One aggregate finds those ids
    by their least and greatest pair, and only their posts are moved and sorted.
    Versions are numbered within slices of ``slice_size`` consecutive ``seq``
    values, so even an id with a large share of all deliveries is sorted in many
    small pieces; a window over the per-slice summaries (rows before the slice,
    last version of the slice before) stitches the slices together. ``posts`` may
    hold copies of a delivery."""
    pair = F.struct("content", "hashtags")
    edited = posts.groupBy("id").agg(F.min(pair).alias("least"), F.max(pair).alias("greatest"))
    edited = edited.where(~F.col("least").eqNullSafe(F.col("greatest"))).select("id")
    values = (
        distinct_deliveries(posts.select("seq", "id", "content", "hashtags").join(edited, "id", "left_semi"))
        .withColumn("slice", F.floor(F.col("seq") / F.lit(slice_size)))
        .repartition("id", "slice")  # shared by the window and the summaries below
    )
    in_slice = Window.partitionBy("id", "slice").orderBy("seq")
    local = values.select(
        "*",
        F.row_number().over(in_slice).alias("local_n"),
        F.lag("content").over(in_slice).alias("lag_content"),
        F.lag("hashtags").over(in_slice).alias("lag_tags"),
    )
    slices = values.groupBy("id", "slice").agg(
        F.count(F.lit(1)).alias("n"), F.max_by(F.struct("content", "hashtags"), F.col("seq")).alias("last")
    )
    across = Window.partitionBy("id").orderBy("slice")
    stitched = slices.select(
        "id",
        "slice",
        F.coalesce(F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lag("last").over(across).alias("prev_last"),
    )
    joined = local.join(stitched, ["id", "slice"])
    first_in_slice = F.col("local_n") == 1
    prev_content = F.when(first_in_slice, F.col("prev_last.content")).otherwise(F.col("lag_content"))
    prev_tags = F.when(first_in_slice, F.col("prev_last.hashtags")).otherwise(F.col("lag_tags"))
    version = (F.col("before") + F.col("local_n")).cast("int")
    changed = F.when(version == 1, F.lit(False)).otherwise(
        ~(F.col("content").eqNullSafe(prev_content) & F.col("hashtags").eqNullSafe(prev_tags))
    )
    return joined.select("id", "seq", version.alias("version"), "content", "hashtags", changed.alias("changed"))


def duplicate_deliveries_report(statuses: DataFrame) -> DataFrame:
    """Ids delivered more than once: deliveries, distinct versions of
    (created_at, user, text, lang, entities) with null equal to null, and the
    first and last ``seq``.

    A version is compared by two independent hashes (96 bits) of its JSON
    rendering with nulls written out, so the shuffles move a few bytes per
    delivery instead of its text; two different versions of one id would have
    to collide in both."""
    version = F.to_json(
        F.struct("created_at", "user", "text", "lang", "entities"), {"ignoreNullFields": "false"}
    )
    deliveries = distinct_deliveries(
        statuses.select(
            "seq", "id", F.xxhash64(version).alias("v1"), F.hash(version).alias("v2")
        )
    )
    per_id = deliveries.groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    ).where(F.col("deliveries") > 1)
    versions = (
        deliveries.join(per_id.select("id"), "id", "left_semi")
        .select("id", "v1", "v2")
        .distinct()
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    return per_id.join(versions, "id").select("id", "deliveries", "versions", "first_seq", "last_seq")


def late_status_report(statuses: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Deliveries that arrived more than ``threshold_seconds`` after creation,
    with the lag in whole seconds rounded down."""
    lag_micros = F.unix_micros("received_at") - F.unix_micros("created_at")
    late = statuses.where(
        F.col("created_at").isNotNull() & (lag_micros > F.lit(threshold_seconds * 1_000_000))
    )
    return distinct_deliveries(
        late.select(
            "seq",
            "id",
            "created_at",
            "received_at",
            F.floor(lag_micros / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
        )
    )


def arrival_lags(statuses: DataFrame) -> DataFrame:
    """``seq, lag``: seconds from creation to arrival for each delivery with a
    creation time."""
    return distinct_deliveries(
        statuses.where(F.col("created_at").isNotNull()).select(
            "seq", seconds_between(F.col("received_at"), F.col("created_at")).alias("lag")
        )
    )


def exact_duplicate_contents(current: DataFrame) -> DataFrame:
    """Non-empty contents held by two or more ids, with ids and distinct users. Current
    posts have one row per id, so ids need no distinct count."""
    rows = current.where(F.col("content") != F.lit("")).select("content", "username")
    per_content = rows.groupBy("content").agg(
        F.count(F.lit(1)).alias("ids"), F.count_distinct("username").alias("users")
    )
    return per_content.where(F.col("ids") >= 2)


def content_length_by_lang(posts: DataFrame) -> DataFrame:
    """Per language (null is its own group): posts, empty posts, mean and
    greatest content length in characters. ``posts`` carries ``seq`` and ``lang``; copies
    of a delivery may remain, since they go here by length, without moving the content."""
    length = F.col("length")
    lengths = distinct_deliveries(posts.select("seq", "lang", F.char_length("content").alias("length")))
    return lengths.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.when(length == 0, 1).otherwise(0)).cast("long").alias("empty_posts"),
        F.avg(length).cast("double").alias("avg_length"),
        F.max(length).cast("int").alias("max_length"),
    )


def post_word_counts(current: DataFrame) -> DataFrame:
    """Occurrences of each word over the content of the current posts."""
    words = current.select(F.explode(content_words(F.col("content"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def hashtag_top_words(current: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent content words among current posts carrying each
    tag, ties by word. Each post pairs its words with its own distinct tags; the
    (tag, word) counts aggregate map-side before the shuffle, and the ranking
    window sees one row per (tag, word)."""
    words = current.select(
        distinct_tag_pieces(F.col("hashtags")).alias("tags"),
        F.explode(content_words(F.col("content"))).alias("word"),
    )
    tag_words = words.select(F.explode("tags").alias("tag"), "word")
    counts = tag_words.groupBy("tag", "word").agg(F.count(F.lit(1)).alias("count"))
    window = Window.partitionBy("tag").orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(window).cast("int"))
    return ranked.where(F.col("rank") <= n).select("tag", "rank", "word", "count")


def sample_posts(posts: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A Bernoulli sample: each post kept independently with ``fraction``.

    The keep decision is a hash of ``seq`` and the seed, so the same seed gives
    the same sample whatever the partitioning or retries."""
    threshold = int(fraction * (1 << 31))
    bucket = F.pmod(F.xxhash64(F.col("seq"), F.lit(seed)), F.lit(1 << 31))
    return posts.where(bucket < F.lit(threshold))


__all__ = [
    "arrival_lags",
    "content_length_by_lang",
    "current_posts",
    "duplicate_deliveries_report",
    "exact_duplicate_contents",
    "hashtag_top_words",
    "late_status_report",
    "latest_by",
    "latest_post_per_id",
    "latest_post_per_user",
    "audit_posts",
    "midpoint_seq",
    "post_edit_history",
    "post_word_counts",
    "posts_as_of_seq",
    "posts_changed_since",
    "sample_posts",
    "top_ranked",
]
