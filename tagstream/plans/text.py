"""Jobs over text: keyword filters, word counts and the raw JSON feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators import text as X
from tagstream.operators.hashtags import hashtag_counts
from tagstream.operators.validation import distinct_deliveries, statuses_to_posts
from tagstream.plans.sql_parts import CONTENT, DELIVERIES, OCCURRENCES
from tagstream.sources.feed import PARSED_COLUMNS, feed_posts, parse_feed
from tagstream.sources.tables import read_statuses, read_table

# Watched terms as matched: trimmed, lower-cased, non-empty, distinct.
_TERMS = """terms AS (
    SELECT DISTINCT lower(trim(term, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS term
    FROM keywords
    WHERE lower(trim(term, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> ''
)"""


def keyword_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose raw text mentions a watched keyword, ignoring case."""
    terms = X.watched_terms(read_table(spark, root, "keywords"))
    statuses = read_statuses(spark, root)
    return distinct_deliveries(
        statuses.where(X.mentions_any(F.col("text"), terms)).select("seq", "id", "text")
    )


KEYWORD_FILTER_JOB_SQL = f"""WITH {DELIVERIES}, {_TERMS}
SELECT seq, id, text FROM deliveries
WHERE EXISTS (SELECT 1 FROM terms WHERE contains(lower(text), term))"""


def keyword_hits_per_term(spark: SparkSession, root: str) -> DataFrame:
    """Per watched keyword, the deliveries whose raw text contains it."""
    terms = X.watched_terms(read_table(spark, root, "keywords"))
    return X.term_hits(read_statuses(spark, root), terms)


KEYWORD_HITS_PER_TERM_SQL = f"""WITH {DELIVERIES}, {_TERMS}
SELECT t.term, count(d.seq) AS deliveries
FROM terms t LEFT JOIN deliveries d ON contains(lower(d.text), t.term)
GROUP BY t.term"""


def keyword_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tag occurrences among accepted posts whose raw text mentions a keyword."""
    terms = X.watched_terms(read_table(spark, root, "keywords"))
    statuses = read_statuses(spark, root).where(X.mentions_any(F.col("text"), terms))
    return hashtag_counts(statuses_to_posts(statuses, columns=("hashtags",)))


KEYWORD_HASHTAG_COUNTS_SQL = f"""WITH {OCCURRENCES}, {_TERMS},
raw AS (SELECT DISTINCT seq, text FROM statuses)
SELECT tag, count(*) AS count FROM occ
WHERE seq IN (SELECT seq FROM raw WHERE EXISTS (SELECT 1 FROM terms WHERE contains(lower(raw.text), term)))
GROUP BY tag"""


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count words over the plain text files at ``input_path`` and save the
    counts as unordered ``(word,count)`` lines at ``output_path``; returns the
    saved counts read back."""
    lines = spark.read.text(input_path)
    X.format_word_counts(X.count_words(lines)).write.mode("errorifexists").text(output_path)
    return X.parse_word_counts(spark.read.text(output_path))


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over every landed text line."""
    return X.count_words(read_table(spark, root, "text_lines"))


WORD_COUNTS_SQL = """SELECT word, count(*) AS count FROM (
    SELECT unnest(regexp_split_to_array(value, '[ \\r\\n]')) AS word FROM text_lines
) WHERE word <> '' GROUP BY word"""


def feed_json_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every raw feed message parsed into the status fields."""
    return parse_feed(read_table(spark, root, "feed_messages")).select(*PARSED_COLUMNS)


# A parsed feed message in DuckDB: a JSON object, or every field null.
_FEED_PARSED = """p AS (
    SELECT msg_offset,
           coalesce(try(json_valid(payload) AND json_type(payload) = 'OBJECT'), false) AS parsed,
           payload
    FROM feed_messages
),
f AS (
    SELECT msg_offset, parsed,
        CASE WHEN parsed AND try(json_type(payload, '$.id')) IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(try(json_extract(payload, '$.id')) AS BIGINT) END AS id,
        CASE WHEN parsed THEN try_strptime(try(json_extract_string(payload, '$.created_at')),
                                           '%a %b %d %H:%M:%S +0000 %Y') END AS created_at,
        CASE WHEN parsed AND try(json_type(payload, '$.user')) = 'OBJECT'
             THEN try(json_extract_string(payload, '$.user.screen_name')) END AS screen_name,
        CASE WHEN parsed THEN try(json_extract_string(payload, '$.text')) END AS text,
        CASE WHEN parsed THEN try(json_extract_string(payload, '$.lang')) END AS lang,
        CASE WHEN parsed AND try(json_type(payload, '$.entities')) = 'OBJECT'
                  AND try(json_type(payload, '$.entities.hashtags')) = 'ARRAY'
             THEN list_transform(try(CAST(json_extract(payload, '$.entities.hashtags') AS JSON[])),
                                 lambda h: json_extract_string(h, '$.text')) END AS tags,
        coalesce(parsed AND try(json_type(payload, '$.user')) = 'OBJECT', false) AS has_user
    FROM p
)"""

FEED_JSON_PARSE_SQL = f"""WITH {_FEED_PARSED}
SELECT msg_offset, parsed, id, timezone('UTC', created_at) AS created_at, screen_name, text, lang, tags FROM f"""


def feed_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tag occurrences over the accepted messages of the raw JSON feed."""
    return hashtag_counts(feed_posts(parse_feed(read_table(spark, root, "feed_messages"))))


# Accepted feed messages in DuckDB.
_FEED_OK = f"""{_FEED_PARSED},
ok AS (SELECT * FROM f WHERE parsed AND id IS NOT NULL AND text IS NOT NULL AND created_at IS NOT NULL
       AND has_user AND screen_name IS NOT NULL AND tags IS NOT NULL
       AND len(list_filter(tags, lambda t: t IS NULL)) = 0 AND len(tags) > 0)"""

FEED_HASHTAG_COUNTS_SQL = f"""WITH {_FEED_OK}
SELECT tag, count(*) AS count FROM (
    SELECT unnest(list_filter(string_split(array_to_string(tags, ','), ','), lambda t: t <> '')) AS tag FROM ok
) GROUP BY tag"""


STREAM_FEED_QUARANTINE_SQL = f"""WITH {_FEED_PARSED},
r AS (SELECT msg_offset, CASE
        WHEN NOT parsed OR id IS NULL THEN 'malformed'
        WHEN text IS NULL THEN 'no_text'
        WHEN created_at IS NULL OR NOT has_user OR screen_name IS NULL OR tags IS NULL
             OR len(list_filter(tags, lambda t: t IS NULL)) > 0 THEN 'malformed'
        WHEN len(tags) = 0 THEN 'no_hashtags' END AS reason
      FROM f)
SELECT m.msg_offset, m.arrived_at, m.payload, r.reason
FROM feed_messages m JOIN r USING (msg_offset) WHERE r.reason IS NOT NULL"""


JSON_FEED_INGEST_SQL = f"""WITH {_FEED_OK}
SELECT CAST(id AS VARCHAR) AS id, screen_name AS username,
       strftime(created_at, '%Y-%m-%d %I:%M:%S') AS created_at, {CONTENT} AS content,
       array_to_string(tags, ',') AS hashtags
FROM ok QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) = 1"""


# Ids named by deletion notices have no post, whichever came first.
FEED_TAKEDOWNS_SQL = f"""WITH named AS (
    SELECT TRY_CAST(try(json_extract(payload, '$.delete.status.id')) AS BIGINT) AS id FROM feed_messages
    WHERE coalesce(try(json_valid(payload) AND json_type(payload) = 'OBJECT'), false)
      AND try(json_type(payload, '$.delete.status.id')) IN ('UBIGINT', 'BIGINT'))
SELECT * FROM ({JSON_FEED_INGEST_SQL}) WHERE id NOT IN (SELECT CAST(id AS VARCHAR) FROM named WHERE id IS NOT NULL)"""


def keyword_alerts_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per watched keyword and hour of arrival, the deliveries that mention it."""
    terms = X.watched_terms(read_table(spark, root, "keywords"))
    return X.term_hits_per_hour(read_statuses(spark, root), terms)


KEYWORD_ALERTS_PER_HOUR_SQL = f"""WITH {DELIVERIES}, {_TERMS}
SELECT t.term, date_trunc('hour', timezone('UTC', d.received_at)) AS hour_start, count(*) AS alerts
FROM terms t JOIN deliveries d ON contains(lower(d.text), t.term) GROUP BY ALL"""
