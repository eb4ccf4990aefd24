"""Jobs over the keyed tables: SQL reads, creation, rebuild, merge, counters
and compaction. Tables are registered in the session catalog under names
unique to the run, at folders under the shared work folder."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions import shorten, utc_date
from tagstream.operators.hashtags import hashtag_counts
from tagstream.operators.validation import statuses_to_posts
from tagstream.operators.posts import audit_posts, current_posts
from tagstream.plans.sql_parts import CURRENT, OCCURRENCES
from tagstream.schemas import POST_FIELDS
from tagstream.session import new_run_dir
from tagstream.sources import store
from tagstream.sources.totals import TotalsTable, read_totals_loads, write_totals_loads
from tagstream.sources.tables import read_statuses, read_table, read_table_stream, table_path
from tagstream.streaming.ingest import run_status_ingest


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def posts_sql_scan(spark: SparkSession, root: str) -> DataFrame:
    """Register the stored posts table in the catalog and read all of it with SQL."""
    name = _name("posts")
    store.ensure_table(spark, name, store.POSTS_DDL, table_path(root, "stored_posts"))
    return spark.sql(f"SELECT * FROM {name}")


POSTS_SQL_SCAN_SQL = "SELECT * FROM stored_posts"


# SQL lookup of the posts carrying one exact tag among their comma-separated tags.
POSTS_WITH_TAG_QUERY = """SELECT id, username, created_at, content, hashtags FROM {table}
WHERE array_contains(split(hashtags, ','), :tag)"""


def posts_with_tag_sql(spark: SparkSession, root: str, tag: str = "LiveNow") -> DataFrame:
    """Every stored post that carries ``tag`` exactly, looked up with SQL."""
    name = _name("posts")
    store.ensure_table(spark, name, store.POSTS_DDL, table_path(root, "stored_posts"))
    return spark.sql(POSTS_WITH_TAG_QUERY.format(table=name), args={"tag": tag})


POSTS_WITH_TAG_SQL_SQL = """SELECT * FROM stored_posts
WHERE list_contains(string_split(hashtags, ','), 'LiveNow')"""


def table_preview(spark: SparkSession, root: str, rows: int = 20, width: int = 20) -> DataFrame:
    """The first rows of the posts table as a console shows them: cells over
    ``width`` characters cut to ``width - 3`` characters and '...'."""
    posts = read_table(spark, root, "stored_posts").limit(rows)
    return posts.select(F.col("id").alias("id_full"), *[shorten(F.col(c), width).alias(c) for c in POST_FIELDS])


def ensure_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the posts and totals tables when missing, keeping existing rows.
    The stored posts are the existing posts table; the step runs twice to show
    that repeating it changes nothing."""
    run = new_run_dir(spark, "ensure")
    posts, totals = _name("posts"), _name("hashtag_totals")
    for _ in range(2):
        result = store.ensure_tables(
            spark, posts, table_path(root, "stored_posts"), totals, f"{run}/hashtag_totals"
        )
    return result


def rebuild_posts_table(spark: SparkSession, root: str) -> DataFrame:
    """Drop and rebuild the posts table from the whole archive of statuses."""
    run = new_run_dir(spark, "rebuild")
    name = _name("posts")
    store.ensure_table(spark, name, store.POSTS_DDL, table_path(root, "stored_posts"))
    return store.rebuild_posts_table(spark, name, run, statuses_to_posts(read_statuses(spark, root), dedupe=False))


def posts_upsert_into_stored(spark: SparkSession, root: str) -> DataFrame:
    """Merge the accepted posts of the statuses into the stored posts table and
    put the merged table in its place."""
    run = new_run_dir(spark, "upsert")
    name = _name("posts")
    stored = store.ensure_table(spark, name, store.POSTS_DDL, table_path(root, "stored_posts"))
    merged = store.merge_posts(stored, statuses_to_posts(read_statuses(spark, root), dedupe=False))
    return store.replace_table(spark, name, merged, run, store.POSTS_DDL)


POSTS_UPSERT_INTO_STORED_SQL = f"""WITH {CURRENT}
SELECT id, username, created_at, content, hashtags FROM stored_posts WHERE id NOT IN (SELECT id FROM cur)
UNION ALL
SELECT id, username, created_at, content, hashtags FROM cur"""


def hashtag_totals_resume(spark: SparkSession, root: str) -> DataFrame:
    """Resume the stored counters and add the new statuses' tag occurrences,
    writing the result back as the totals table."""
    run = new_run_dir(spark, "resume")
    name = _name("hashtag_totals")
    stored = read_table(spark, root, "stored_tag_counts")
    new = hashtag_counts(statuses_to_posts(read_statuses(spark, root), columns=("hashtags",)))
    return store.replace_table(spark, name, store.resume_totals(stored, new), run, store.TOTALS_DDL)


HASHTAG_TOTALS_RESUME_SQL = f"""WITH {OCCURRENCES},
n AS (SELECT tag, count(*) AS c FROM occ GROUP BY tag)
SELECT coalesce(s.tag, n.tag) AS tag, coalesce(CAST(s.count AS BIGINT), 0) + coalesce(n.c, 0) AS count
FROM stored_tag_counts s FULL OUTER JOIN n ON s.tag = n.tag"""


def hashtag_totals_table(spark: SparkSession, root: str) -> DataFrame:
    """Tag counts added load by load to a totals table and read back.

    Each UTC day of arrival is one load and writes its own partition; loads
    are written in one job with dynamic partition overwrite, so running a load
    again replaces its partition instead of adding to it."""
    run = new_run_dir(spark, "totals-loads")
    path = f"{run}/hashtag_totals"
    posts = statuses_to_posts(read_statuses(spark, root), ["received_at"], columns=("hashtags", "received_at"))
    write_totals_loads(posts, path, F.date_format(utc_date(F.col("received_at")), "yyyy-MM-dd"))
    return read_totals_loads(spark, path)


def compact_totals_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Totals added day by day, compacted once halfway and again at the end; returns the
    stored rows, one per tag. The load before the first compaction is repeated after it, as
    a retry would, and adds nothing."""
    run = new_run_dir(spark, "totals-compact")
    posts = statuses_to_posts(read_statuses(spark, root), ["received_at"], columns=("hashtags", "received_at"))
    day = F.date_format(utc_date(F.col("received_at")), "yyyy-MM-dd")
    table = TotalsTable(spark, _name("hashtag_totals"), f"{run}/table", f"{run}/loads")
    first, last = posts.agg(F.min(day), F.max(day)).first()
    if first is None:
        return table.compact()
    middle = str(dt.date.fromisoformat(first) + (dt.date.fromisoformat(last) - dt.date.fromisoformat(first)) // 2)
    write_totals_loads(posts.where(day <= middle), table.loads, day)
    table.compact()
    write_totals_loads(posts.where(day >= middle), table.loads, day)
    return table.compact()


def posts_table_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every id at which the stored posts table differs from one rebuilt from the archive."""
    expected = current_posts(statuses_to_posts(read_statuses(spark, root), dedupe=False))
    return audit_posts(read_table(spark, root, "stored_posts"), expected)


POSTS_TABLE_AUDIT_SQL = f"""WITH {CURRENT},
both_tables AS (
    SELECT coalesce(s.id, c.id) AS id, s.id IS NULL AS missing, c.id IS NULL AS extra,
           list_filter([CASE WHEN s.username IS DISTINCT FROM c.username THEN 'username' END,
                        CASE WHEN s.created_at IS DISTINCT FROM c.created_at THEN 'created_at' END,
                        CASE WHEN s.content IS DISTINCT FROM c.content THEN 'content' END,
                        CASE WHEN s.hashtags IS DISTINCT FROM c.hashtags THEN 'hashtags' END],
                       lambda f: f IS NOT NULL) AS fields
    FROM stored_posts s FULL OUTER JOIN cur c ON s.id = c.id)
SELECT id, CASE WHEN missing THEN 'missing' WHEN extra THEN 'extra' ELSE 'different' END AS state,
       CASE WHEN missing OR extra THEN [] ELSE fields END AS fields
FROM both_tables WHERE missing OR extra OR len(fields) > 0"""


def labelled_posts_load(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load the current posts into a table whose columns carry display
    labels (``Created At``, ``Username``, ``Tweet Content``, ``Hashtags``)."""
    run = new_run_dir(spark, "labelled")
    current = current_posts(statuses_to_posts(read_statuses(spark, root), dedupe=False))
    return store.load_labelled_posts(spark, _name("labelled_posts"), run, current)


LABELLED_POSTS_LOAD_SQL = f"""WITH {CURRENT}
SELECT id, created_at AS "Created At", username AS "Username", content AS "Tweet Content",
       hashtags AS "Hashtags"
FROM cur"""


def compact_posts_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Stream the statuses into per-batch posts partitions, then compact them
    into one table with one row per id and switch the table that readers use to it."""
    run = new_run_dir(spark, "compact")
    name = _name("posts")
    store.ensure_table(spark, name, store.COMPACTED_POSTS_DDL, f"{run}/before")
    _, tables = run_status_ingest(
        spark,
        read_table_stream(spark, root, "statuses"),
        f"{run}/tables",
        f"{run}/checkpoint",
        {"availableNow": True},
        preview_rows=0,
    )
    return store.compact_posts(spark, tables, name, f"{run}/compacted").select(*POST_FIELDS)
