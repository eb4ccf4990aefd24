"""Jobs over what posts quote and whom they name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagstream.operators import network
from tagstream.plans.sql_parts import DELIVERIES
from tagstream.sources.tables import read_statuses


def repost_spread(spark: SparkSession, root: str) -> DataFrame:
    """How many reposts and reposters each quoted post has, and when the first one came."""
    return network.repost_spread(read_statuses(spark, root))


_TRIM = "regexp_replace(regexp_replace({}, '^[\\x00-\\x20]+', ''), '[\\x00-\\x20]+\\z', '')"

REPOST_SPREAD_SQL = f"""WITH {DELIVERIES},
d AS (SELECT seq, id, "user".screen_name AS username, {_TRIM.format("text")} AS t, received_at
      FROM deliveries WHERE text IS NOT NULL),
r AS (SELECT id, username, received_at, regexp_extract(t, '^RT @([A-Za-z0-9_]+):', 1) AS quoted_name,
             {_TRIM.format("regexp_replace(t, '^RT @[A-Za-z0-9_]+:', '')")} AS quoted
      FROM d WHERE regexp_matches(t, '^RT @[A-Za-z0-9_]+:')),
o AS (SELECT username, t, arg_min(id, seq) AS id FROM d WHERE username IS NOT NULL GROUP BY ALL)
SELECT o.id, o.username, count(DISTINCT r.id) AS reposts, count(DISTINCT r.username) AS reposters,
       min(r.received_at) AS first_repost_at
FROM r JOIN o ON r.quoted_name = o.username AND r.quoted = o.t
WHERE r.quoted <> '' GROUP BY o.id, o.username"""


def mention_network(spark: SparkSession, root: str) -> DataFrame:
    """Who names whom, weighted by the number of posts."""
    return network.mention_network(read_statuses(spark, root))


# DuckDB has no look-behind: a mark put before each "@" keeps the character before it free to match.
MENTION_NETWORK_SQL = """WITH m AS (
    SELECT id, "user".screen_name AS author,
           unnest(regexp_extract_all(regexp_replace(text, '@', ' @@', 'g'), '(?:^|[^A-Za-z0-9_]) @@([A-Za-z0-9_]+)', 1)) AS mentioned
    FROM statuses WHERE text IS NOT NULL AND "user".screen_name IS NOT NULL)
SELECT author, mentioned, count(DISTINCT id) AS posts FROM m GROUP BY ALL"""
