"""Batch jobs over the landed ``statuses`` table (and the stored counters).

Each job is a function of ``(spark, root)``: it reads the tables under
``root`` and returns a lazy DataFrame. The ``*_SQL`` constants state the same
results in DuckDB SQL over the same tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.functions.time import POSTS_TIME_PATTERN
from tagstream.functions import bucket_start, tag_pieces
from tagstream.operators import hashtags as H
from tagstream.operators import posts as P
from tagstream.operators import validation as V
from tagstream.plans.sql_parts import (
    CONTENT,
    CREATED_TEXT,
    CURRENT,
    DELIVERIES,
    HASHTAGS,
    OCCURRENCES,
    POSTS,
    REASON,
)
from tagstream.session import new_run_dir
from tagstream.sources.tables import read_statuses, read_table

ARRIVAL_INTERVAL_MICROS = 5_000_000


def _posts(
    spark: SparkSession,
    root: str,
    *extra: str,
    columns: tuple[str, ...] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Accepted deliveries. Jobs whose result cannot change when a copy of a
    delivery appears twice (a last-arrival pick, min/max, distinct counts)
    pass ``dedupe=False`` and save the shuffle that removes copies."""
    return V.statuses_to_posts(read_statuses(spark, root), extra, columns=columns, dedupe=dedupe)


def _tags(spark: SparkSession, root: str, *more: str, dedupe: bool = True) -> DataFrame:
    """Accepted deliveries narrowed to ``seq``, ``hashtags`` and ``more``
    (post fields, or status columns such as ``lang`` or ``created_ts``)."""
    extra = [c for c in more if c not in V.POST_COLUMNS]
    return _posts(spark, root, *extra, columns=("hashtags", *more), dedupe=dedupe)


def _current(spark: SparkSession, root: str, *values: str) -> DataFrame:
    needed = list(values) if values else None
    columns = ("id", *values) if values else None
    return P.current_posts(_posts(spark, root, columns=columns, dedupe=False), needed)


# --- validation and the post fields -----------------------------------------


def statuses_to_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted delivery as a post of five strings plus its ``seq``."""
    return _posts(spark, root)


STATUSES_TO_POSTS_SQL = f"""WITH {POSTS}
SELECT seq, id, username, created_at, content, hashtags FROM posts"""


def reject_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected delivery with its first failing check, written to a
    quarantine table and read back from it."""
    path = f"{new_run_dir(spark, 'quarantine')}/rejects"
    V.reject_malformed(read_statuses(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.schema("seq BIGINT, id BIGINT, reason STRING").parquet(path)


REJECT_MALFORMED_SQL = f"""WITH {DELIVERIES}
SELECT seq, id, reason FROM (SELECT seq, id, {REASON} AS reason FROM deliveries)
WHERE reason IS NOT NULL"""


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries per validation outcome."""
    return V.outcome_counts(read_statuses(spark, root))


REJECT_REASON_COUNTS_SQL = f"""WITH {DELIVERIES}
SELECT coalesce({REASON}, 'accepted') AS outcome, count(*) AS deliveries
FROM deliveries GROUP BY ALL"""


def filter_has_text(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that carry text, empty and blank text included."""
    return V.filter_has_text(read_statuses(spark, root))


FILTER_HAS_TEXT_SQL = f"""WITH {DELIVERIES}
SELECT seq, id, text FROM deliveries WHERE text IS NOT NULL"""


def filter_has_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries with at least one hashtag entity, with the number of entities."""
    return V.filter_has_hashtags(read_statuses(spark, root))


FILTER_HAS_HASHTAGS_SQL = f"""WITH {DELIVERIES}
SELECT seq, id, CAST(len(entities.hashtags) AS INTEGER) AS n_tags FROM deliveries
WHERE entities IS NOT NULL AND entities.hashtags IS NOT NULL AND len(entities.hashtags) > 0"""


def flatten_status(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery on flat columns: string id, author, event time, raw text, tag texts."""
    return V.flatten_status(read_statuses(spark, root))


FLATTEN_STATUS_SQL = f"""WITH {DELIVERIES}
SELECT seq, CAST(id AS VARCHAR) AS id, "user".screen_name AS username, created_at, text,
       list_transform(entities.hashtags, lambda h: h.text) AS tags
FROM deliveries"""


def format_created_at(spark: SparkSession, root: str, pattern: str = POSTS_TIME_PATTERN) -> DataFrame:
    """Every delivery's creation time as UTC text, by default as the posts table writes it (12-hour clock)."""
    return V.created_text(read_statuses(spark, root), pattern)


FORMAT_CREATED_AT_SQL = f"""WITH {DELIVERIES}
SELECT seq, {CREATED_TEXT} AS created_text FROM deliveries"""


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery's text cleaned as the posts table stores it."""
    return V.cleaned_content(read_statuses(spark, root))


NORMALIZE_TEXT_SQL = f"""WITH {DELIVERIES}
SELECT seq, {CONTENT} AS content FROM deliveries"""


def join_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery's tag texts joined by commas, order, case and repeats kept."""
    return V.joined_hashtags(read_statuses(spark, root))


JOIN_HASHTAGS_SQL = f"""WITH {DELIVERIES}
SELECT seq,
       CASE WHEN len(list_filter(entities.hashtags, lambda h: h IS NULL OR h.text IS NULL)) = 0
            THEN {HASHTAGS} END AS hashtags
FROM deliveries"""


# --- hashtag occurrences ----------------------------------------------------


def explode_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """One row per tag occurrence of each accepted delivery, with its position."""
    return H.explode_hashtags(_tags(spark, root))


EXPLODE_HASHTAGS_SQL = f"""WITH {POSTS}
SELECT seq, CAST(pos AS INTEGER) AS pos, tag FROM (
    SELECT seq, unnest(pieces) AS tag, unnest(range(1, len(pieces) + 1)) AS pos
    FROM (SELECT seq, list_filter(string_split(hashtags, ','), lambda t: t <> '') AS pieces FROM posts)
)"""


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each exact hashtag was used over all accepted deliveries."""
    return H.hashtag_counts(_tags(spark, root))


HASHTAG_COUNTS_SQL = f"""WITH {OCCURRENCES}
SELECT tag, count(*) AS count FROM occ GROUP BY tag"""


def top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The ten most used tags, ranked by count with ties broken by tag."""
    return H.top_hashtags(_tags(spark, root), 10)


TOP_HASHTAGS_SQL = f"""WITH {OCCURRENCES}, c AS (SELECT tag, count(*) AS count FROM occ GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY count DESC, tag) AS INTEGER) AS rank, tag, count
FROM c ORDER BY count DESC, tag LIMIT 10"""


def hashtag_counts_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """Tag occurrences per language of the status."""
    return H.hashtag_counts_by_lang(_tags(spark, root, "lang"))


HASHTAG_COUNTS_BY_LANG_SQL = f"""WITH {OCCURRENCES}
SELECT lang, tag, count(*) AS count FROM occ GROUP BY lang, tag"""


def hashtag_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Tag occurrences per UTC hour of creation time."""
    return H.hashtag_counts_hourly(_tags(spark, root, "created_ts"))


HASHTAG_COUNTS_HOURLY_SQL = f"""WITH {OCCURRENCES}
SELECT date_trunc('hour', created_ts) AS hour_start, tag, count(*) AS count
FROM occ GROUP BY ALL"""


def hashtag_trend_delta(spark: SparkSession, root: str) -> DataFrame:
    """How each tag's hourly count changed from the hour before."""
    return H.hashtag_trend_delta(H.hashtag_counts_hourly(_tags(spark, root, "created_ts")))


HASHTAG_TREND_DELTA_SQL = f"""WITH {OCCURRENCES},
h AS (SELECT date_trunc('hour', created_ts) AS hour_start, tag, count(*) AS count FROM occ GROUP BY ALL)
SELECT a.hour_start, a.tag, a.count, coalesce(b.count, 0) AS prev_count,
       a.count - coalesce(b.count, 0) AS delta
FROM h a LEFT JOIN h b ON a.tag = b.tag AND b.hour_start = a.hour_start - INTERVAL 1 HOUR"""


def hashtag_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Hours of creation time in which a tag is used at least five times and at
    least three times as often as its average over the day before."""
    return H.hashtag_bursts(H.hashtag_counts_hourly(_tags(spark, root, "created_ts")))


HASHTAG_BURSTS_SQL = f"""WITH {OCCURRENCES},
h AS (SELECT date_trunc('hour', created_ts) AS hour_start, tag, count(*) AS count FROM occ GROUP BY ALL),
t AS (SELECT hour_start, tag, count,
             coalesce(sum(count) OVER (PARTITION BY tag ORDER BY hour_start
                 RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) / 24.0 AS trailing_avg
      FROM h)
SELECT hour_start, tag, count, trailing_avg FROM t WHERE count >= 5 AND count >= 3 * trailing_avg"""


def hashtag_running_totals_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Each tag's all-time counter as it grew, hour by hour of arrival."""
    return H.hashtag_running_totals_hourly(_tags(spark, root, "received_at"))


HASHTAG_RUNNING_TOTALS_HOURLY_SQL = f"""WITH {OCCURRENCES},
h AS (SELECT date_trunc('hour', received_at) AS hour_start, tag, count(*) AS added FROM occ GROUP BY ALL)
SELECT hour_start, tag, added,
       sum(added) OVER (PARTITION BY tag ORDER BY hour_start) AS total
FROM h"""


def tag_daily_rank(spark: SparkSession, root: str) -> DataFrame:
    """Dense ranks of tags by count within each UTC day of creation, top ten ranks."""
    return H.tag_daily_rank(_tags(spark, root, "created_ts"), 10)


TAG_DAILY_RANK_SQL = f"""WITH {OCCURRENCES},
d AS (SELECT CAST(timezone('UTC', created_ts) AS DATE) AS day, tag, count(*) AS count FROM occ GROUP BY ALL)
SELECT day, tag, count, rank FROM (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY day ORDER BY count DESC) AS INTEGER) AS rank FROM d
) WHERE rank <= 10"""


def hashtag_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Tags that differ only in letter case, with how the count splits."""
    return H.hashtag_case_variants(H.hashtag_counts(_tags(spark, root)))


HASHTAG_CASE_VARIANTS_SQL = f"""WITH {OCCURRENCES},
c AS (SELECT tag, count(*) AS count, lower(tag) AS folded FROM occ GROUP BY tag)
SELECT folded, tag, count, CAST(count(*) OVER (PARTITION BY folded) AS INTEGER) AS variants
FROM c QUALIFY count(*) OVER (PARTITION BY folded) >= 2"""


def new_tags_vs_stored(spark: SparkSession, root: str) -> DataFrame:
    """Tags in the new statuses that the stored counters do not know yet."""
    counts = H.hashtag_counts(_tags(spark, root))
    return H.new_tags_vs_stored(counts, read_table(spark, root, "stored_tag_counts"))


NEW_TAGS_VS_STORED_SQL = f"""WITH {OCCURRENCES}
SELECT tag, count(*) AS count FROM occ
WHERE tag NOT IN (SELECT tag FROM stored_tag_counts) GROUP BY tag"""


def hashtag_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct authors and distinct status ids per tag."""
    return H.hashtag_distinct_users(_tags(spark, root, "username", "id", dedupe=False))


HASHTAG_DISTINCT_USERS_SQL = f"""WITH {OCCURRENCES}
SELECT tag, count(DISTINCT username) AS users, count(DISTINCT id) AS ids FROM occ GROUP BY tag"""


def hashtag_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """When each tag was first and last used, by creation time and arrival."""
    return H.hashtag_first_last_seen(_tags(spark, root, "created_ts", dedupe=False))


HASHTAG_FIRST_LAST_SEEN_SQL = f"""WITH {OCCURRENCES}
SELECT tag, min(created_ts) AS first_created, max(created_ts) AS last_created,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM occ GROUP BY tag"""


def user_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted deliveries, distinct ids and tag occurrences per author."""
    return H.user_post_counts(_tags(spark, root, "username", "id"))


USER_POST_COUNTS_SQL = f"""WITH {POSTS}
SELECT username, count(*) AS deliveries, count(DISTINCT id) AS ids,
       sum(len(list_filter(string_split(hashtags, ','), lambda t: t <> ''))) AS tag_occurrences
FROM posts GROUP BY username"""


def author_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """When each author was first and last seen, how often, and the first tag
    they used, for growth reports."""
    return H.author_first_seen(_tags(spark, root, "username", "received_at"))


AUTHOR_FIRST_SEEN_SQL = f"""WITH {POSTS}
SELECT username, min(received_at) AS first_seen, max(received_at) AS last_seen, count(*) AS deliveries,
       arg_min_null(list_filter(string_split(hashtags, ','), lambda t: t <> '')[1], seq) AS first_tag
FROM posts GROUP BY username"""


def author_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many authors come back: by the day of their first post, those who post again
    on each later day."""
    return H.author_retention(_posts(spark, root, "created_ts", columns=("username", "created_ts"), dedupe=False))


AUTHOR_RETENTION_SQL = f"""WITH {POSTS},
active AS (SELECT DISTINCT username, CAST(timezone('UTC', created_ts) AS DATE) AS day FROM posts),
cohorts AS (SELECT username, min(day) AS cohort_day FROM active GROUP BY username),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_after, count(*) AS authors, any_value(cohort_size) AS cohort_size
FROM active JOIN cohorts USING (username) JOIN sizes USING (cohort_day) GROUP BY cohort_day, day"""


def top_posters(spark: SparkSession, root: str) -> DataFrame:
    """The twenty authors with the most accepted deliveries."""
    return H.top_posters(_posts(spark, root, columns=("username",)), 20)


TOP_POSTERS_SQL = f"""WITH {POSTS}, c AS (SELECT username, count(*) AS deliveries FROM posts GROUP BY username)
SELECT CAST(row_number() OVER (ORDER BY deliveries DESC, username) AS INTEGER) AS rank,
       username, deliveries
FROM c ORDER BY deliveries DESC, username LIMIT 20"""


def hashtag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Current posts per pair of different tags carried together."""
    return H.hashtag_pairs(_current(spark, root, "hashtags"))


HASHTAG_COOCCURRENCE_SQL = f"""WITH {CURRENT},
t AS (SELECT DISTINCT id, unnest(list_filter(string_split(hashtags, ','), lambda x: x <> '')) AS tag FROM cur)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag GROUP BY ALL"""


# --- the posts table and its history ----------------------------------------


def latest_post_per_id(spark: SparkSession, root: str) -> DataFrame:
    """The keyed posts table with the winning ``seq``."""
    return P.latest_post_per_id(_posts(spark, root, dedupe=False))


LATEST_POST_PER_ID_SQL = f"""WITH {CURRENT}
SELECT id, seq, username, created_at, content, hashtags FROM cur"""


def latest_post_per_user(spark: SparkSession, root: str) -> DataFrame:
    """The last-arrived accepted post of each author."""
    return P.latest_post_per_user(
        _posts(spark, root, columns=("username", "id", "content", "hashtags"), dedupe=False)
    )


LATEST_POST_PER_USER_SQL = f"""WITH {POSTS}
SELECT username, seq, id, content, hashtags FROM posts
QUALIFY row_number() OVER (PARTITION BY username ORDER BY seq DESC) = 1"""


def posts_as_of_seq(spark: SparkSession, root: str, as_of_seq: int | None = None) -> DataFrame:
    """The posts table as it stood after an arrival point (default: the middle seq)."""
    statuses = read_statuses(spark, root)
    point = P.midpoint_seq(statuses) if as_of_seq is None else as_of_seq
    return P.posts_as_of_seq(V.statuses_to_posts(statuses, dedupe=False), point)


POSTS_AS_OF_SEQ_SQL = f"""WITH {POSTS},
p AS (SELECT (min(seq) + max(seq)) // 2 AS point FROM statuses)
SELECT id, username, created_at, content, hashtags FROM posts
WHERE seq <= (SELECT point FROM p)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1"""


def posts_changed_since(spark: SparkSession, root: str, since_seq: int | None = None) -> DataFrame:
    """Posts-table rows inserted or changed after an arrival point, for incremental copies."""
    statuses = read_statuses(spark, root)
    point = P.midpoint_seq(statuses) if since_seq is None else since_seq
    return P.posts_changed_since(V.statuses_to_posts(statuses, dedupe=False), point)


POSTS_CHANGED_SINCE_SQL = f"""WITH {POSTS},
p AS (SELECT (min(seq) + max(seq)) // 2 AS point FROM statuses),
new AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
old AS (SELECT * FROM posts WHERE seq <= (SELECT point FROM p)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT n.id, CASE WHEN o.id IS NULL THEN 'insert' ELSE 'update' END AS change,
       n.username, n.created_at, n.content, n.hashtags
FROM new n LEFT JOIN old o ON n.id = o.id
WHERE o.id IS NULL OR n.username IS DISTINCT FROM o.username
   OR n.created_at IS DISTINCT FROM o.created_at OR n.content IS DISTINCT FROM o.content
   OR n.hashtags IS DISTINCT FROM o.hashtags"""


def post_edit_history(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted version of posts whose content or tags changed."""
    return P.post_edit_history(_posts(spark, root))


POST_EDIT_HISTORY_SQL = f"""WITH {POSTS},
e AS (SELECT id FROM posts GROUP BY id HAVING count(DISTINCT (content, hashtags)) > 1)
SELECT id, seq, CAST(row_number() OVER w AS INTEGER) AS version, content, hashtags,
       coalesce(content <> lag(content) OVER w OR hashtags <> lag(hashtags) OVER w, false) AS changed
FROM posts WHERE id IN (SELECT id FROM e)
WINDOW w AS (PARTITION BY id ORDER BY seq)"""


def duplicate_deliveries_report(spark: SparkSession, root: str) -> DataFrame:
    """Ids delivered more than once: exact redeliveries versus changed versions."""
    return P.duplicate_deliveries_report(read_statuses(spark, root))


DUPLICATE_DELIVERIES_REPORT_SQL = f"""WITH {DELIVERIES}
SELECT id, count(*) AS deliveries,
       count(DISTINCT (created_at, "user", text, lang, entities)) AS versions,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM deliveries GROUP BY id HAVING count(*) > 1"""


def late_status_report(spark: SparkSession, root: str, threshold_seconds: int = 600) -> DataFrame:
    """Deliveries that arrived more than ten minutes, or another threshold, after they were created."""
    return P.late_status_report(read_statuses(spark, root), threshold_seconds)


LATE_STATUS_REPORT_SQL = f"""WITH {DELIVERIES}
SELECT seq, id, created_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM deliveries
WHERE created_at IS NOT NULL AND epoch_us(received_at) - epoch_us(created_at) > 600000000"""


def exact_duplicate_contents(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned contents shared by several current posts, such as copy-pasted spam."""
    return P.exact_duplicate_contents(_current(spark, root, "username", "content"))


EXACT_DUPLICATE_CONTENTS_SQL = f"""WITH {CURRENT}
SELECT content, count(DISTINCT id) AS ids, count(DISTINCT username) AS users
FROM cur WHERE content <> '' GROUP BY content HAVING count(DISTINCT id) >= 2"""


def content_length_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """Length summary of cleaned content per language."""
    return P.content_length_by_lang(_posts(spark, root, "lang", columns=("content", "lang"), dedupe=False))


CONTENT_LENGTH_BY_LANG_SQL = f"""WITH {POSTS}
SELECT lang, count(*) AS posts, sum(CASE WHEN length(content) = 0 THEN 1 ELSE 0 END) AS empty_posts,
       avg(length(content)) AS avg_length, CAST(max(length(content)) AS INTEGER) AS max_length
FROM posts GROUP BY lang"""


def post_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over the content of the current posts."""
    return P.post_word_counts(_current(spark, root, "content"))


POST_WORD_COUNTS_SQL = f"""WITH {CURRENT},
w AS (SELECT unnest(regexp_split_to_array(content, '[ \\t\\n\\v\\f\\r]+')) AS word FROM cur)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word"""


def hashtag_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent content words among current posts carrying each tag."""
    return P.hashtag_top_words(_current(spark, root, "content", "hashtags"), 5)


HASHTAG_TOP_WORDS_SQL = f"""WITH {CURRENT},
t AS (SELECT DISTINCT id, unnest(list_filter(string_split(hashtags, ','), lambda x: x <> '')) AS tag FROM cur),
w AS (SELECT id, unnest(regexp_split_to_array(content, '[ \\t\\n\\v\\f\\r]+')) AS word FROM cur),
c AS (SELECT t.tag, w.word, count(*) AS count FROM t JOIN w ON t.id = w.id WHERE w.word <> '' GROUP BY ALL)
SELECT tag, CAST(rank AS INTEGER) AS rank, word, count FROM (
    SELECT *, row_number() OVER (PARTITION BY tag ORDER BY count DESC, word) AS rank FROM c
) WHERE rank <= 5"""


def sample_posts(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of accepted posts."""
    return P.sample_posts(_posts(spark, root), fraction, seed)


# --- arrival intervals ------------------------------------------------------


def arrivals_per_interval(spark: SparkSession, root: str) -> DataFrame:
    """Per five-second arrival interval: deliveries, accepted, rejected and the
    tag occurrences they added."""
    statuses = read_statuses(spark, root)
    rows = V.distinct_deliveries(
        statuses.select(
            "seq",
            bucket_start(F.col("received_at"), ARRIVAL_INTERVAL_MICROS).alias("interval_start"),
            V.reject_reason().isNull().alias("ok"),
            F.when(
                V.reject_reason().isNull(),
                F.size(tag_pieces(F.array_join(F.col("entities.hashtags.text"), ","))),
            ).otherwise(0).alias("n_tags"),
        )
    )
    return rows.groupBy("interval_start").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.col("ok").cast("long")).alias("accepted"),
        F.sum((~F.col("ok")).cast("long")).alias("rejected"),
        F.sum(F.col("n_tags").cast("long")).alias("tag_occurrences"),
    )


ARRIVALS_PER_INTERVAL_SQL = f"""WITH {DELIVERIES},
d AS (SELECT to_timestamp((epoch_us(received_at) // 5000000) * 5) AS interval_start,
             ({REASON}) IS NULL AS ok,
             CASE WHEN ({REASON}) IS NULL
                  THEN len(list_filter(string_split({HASHTAGS}, ','), lambda t: t <> '')) ELSE 0 END AS n
      FROM deliveries)
SELECT interval_start, count(*) AS deliveries, sum(CAST(ok AS BIGINT)) AS accepted,
       sum(CAST(NOT ok AS BIGINT)) AS rejected, sum(n) AS tag_occurrences
FROM d GROUP BY interval_start"""


def stream_preview(
    spark: SparkSession, root: str, rows_per_interval: int = 10, salts: int = 64
) -> DataFrame:
    """Up to ten posts from each five-second arrival interval, the console
    preview of each micro-batch.

    An interval can hold a large share of all arrivals, so the pick runs in
    two steps: the first ``rows_per_interval`` posts by ``seq`` within each
    (interval, salt) slice, then within the interval over at most
    ``rows_per_interval * salts`` survivors."""
    posts = _posts(spark, root, "received_at").withColumn(
        "interval_start", bucket_start(F.col("received_at"), ARRIVAL_INTERVAL_MICROS)
    )
    salted = posts.withColumn("salt", F.pmod(F.xxhash64("seq"), F.lit(salts)))
    by_slice = Window.partitionBy("interval_start", "salt").orderBy("seq")
    firsts = salted.withColumn("_n", F.row_number().over(by_slice)).where(F.col("_n") <= rows_per_interval)
    by_interval = Window.partitionBy("interval_start").orderBy("seq")
    return (
        firsts.withColumn("_n", F.row_number().over(by_interval))
        .where(F.col("_n") <= rows_per_interval)
        .select("interval_start", *V.POST_COLUMNS)
    )
