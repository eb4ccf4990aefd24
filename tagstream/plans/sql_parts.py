"""Shared pieces of the reference SQL (DuckDB dialect) that tests run over the
same parquet tables, registered as views under their table names.

They state the acceptance rules and post fields once, so each query's own SQL
reads as its definition on top of them.
"""

# One row per delivery: rows sharing a seq are copies.
DELIVERIES = """deliveries AS (
    SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY seq) = 1
)"""

# The first failing check of a status, or NULL when it is accepted.
REASON = """CASE
    WHEN text IS NULL THEN 'no_text'
    WHEN created_at IS NULL OR "user" IS NULL OR "user".screen_name IS NULL
         OR entities IS NULL OR entities.hashtags IS NULL
         OR len(list_filter(entities.hashtags, lambda h: h IS NULL OR h.text IS NULL)) > 0
        THEN 'malformed'
    WHEN len(entities.hashtags) = 0 THEN 'no_hashtags'
END"""

# Cleaned content: delete all but ASCII letters and the six white space
# characters, trim them from both ends, lower-case, CRLF then CR or LF to space.
CONTENT = """regexp_replace(
    replace(
        lower(trim(regexp_replace(text, '[^a-zA-Z \\t\\n\\v\\f\\r]', '', 'g'),
                   chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))),
        chr(13) || chr(10), ' '),
    '[\\r\\n]', ' ', 'g')"""

CREATED_TEXT = "strftime(timezone('UTC', created_at), '%Y-%m-%d %I:%M:%S')"

HASHTAGS = "array_to_string(list_transform(entities.hashtags, lambda h: h.text), ',')"

# Accepted deliveries as posts, with the status columns used by analytics.
POSTS = f"""{DELIVERIES},
posts AS (
    SELECT seq, CAST(id AS VARCHAR) AS id, "user".screen_name AS username,
           {CREATED_TEXT} AS created_at, {CONTENT} AS content, {HASHTAGS} AS hashtags,
           lang, created_at AS created_ts, received_at
    FROM deliveries WHERE ({REASON}) IS NULL
)"""

# One row per tag occurrence of an accepted delivery.
OCCURRENCES = f"""{POSTS},
occ AS (
    SELECT seq, id, username, lang, created_ts, received_at,
           unnest(list_filter(string_split(hashtags, ','), lambda t: t <> '')) AS tag
    FROM posts
)"""

# The posts table: the last-arrived accepted post of each id.
CURRENT = f"""{POSTS},
cur AS (
    SELECT id, seq, username, created_at, content, hashtags
    FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)"""
