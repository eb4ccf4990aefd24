"""Who repeats and who mentions whom, read from the raw text of deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A repost quotes its original behind "RT @name:"; a name has ASCII letters, digits and "_".
REPOST = r"(?s)^RT @([A-Za-z0-9_]+):(.*)$"
# An "@" right after such a character belongs to a mail address.
MENTION = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"

SALTS = 16


def _trimmed(text: Column) -> Column:
    """``text`` without characters up to U+0020 at both ends."""
    return F.btrim(text, F.lit("".join(map(chr, range(0x21)))))


def _key(name: Column, text: Column) -> list[Column]:
    """A post's author and text as two hashes, so joins move no texts. Two posts share both
    by chance once in 2^128 pairs."""
    return [F.xxhash64(name, text).alias("k1"), F.xxhash64(F.lit("again"), text, name).alias("k2")]


def repost_spread(statuses: DataFrame) -> DataFrame:
    """How far posts spread by reposts that quote them: per original ``id, username`` the
    distinct ``reposts`` and ``reposters``, and ``first_repost_at``.

    The original of a repost is the earliest arrival with the quoted author and text; it may
    arrive after the repost. Copies and redeliveries collapse before the join, and an
    original is dealt to ``SALTS`` rows, so the reposts of a hot one are joined by many tasks."""
    text, name = _trimmed(F.col("text")), F.col("user.screen_name")
    quoted = _trimmed(F.regexp_extract(text, REPOST, 2))
    reposts = (
        statuses.where(text.rlike(REPOST) & (quoted != ""))
        .select(*_key(F.regexp_extract(text, REPOST, 1), quoted), F.col("id").alias("repost"), name.alias("reposter"), "received_at")
        .groupBy("k1", "k2", "repost", "reposter")
        .agg(F.min("received_at").alias("at"))
        .withColumn("salt", F.pmod(F.xxhash64("repost"), F.lit(SALTS)).cast("int"))
    )
    written = statuses.where(name.isNotNull() & F.col("text").isNotNull())
    originals = (
        written.select(*_key(name, text), "seq", "id", name.alias("username"))
        .join(reposts.select("k1", "k2").distinct(), ["k1", "k2"], "left_semi")
        .groupBy("k1", "k2")
        .agg(F.min_by(F.struct("id", "username"), "seq").alias("original"))
        .select("k1", "k2", "original.*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    return (
        reposts.join(originals, ["k1", "k2", "salt"])
        .groupBy("id", "username")
        .agg(
            F.count_distinct("repost").alias("reposts"),
            F.count_distinct("reposter").alias("reposters"),
            F.min("at").alias("first_repost_at"),
        )
    )


def mention_network(statuses: DataFrame) -> DataFrame:
    """``author, mentioned, posts``: in how many posts (distinct ids) an author names
    another, in any delivery of them. Names keep their case; an author may name itself."""
    named = F.array_distinct(F.regexp_extract_all("text", F.lit(MENTION), F.lit(1)))
    pairs = statuses.where(F.col("user.screen_name").isNotNull() & F.col("text").contains("@")).select(
        F.col("user.screen_name").alias("author"), F.explode(named).alias("mentioned"), "id"
    )
    return pairs.distinct().groupBy("author", "mentioned").agg(F.count(F.lit(1)).alias("posts"))
