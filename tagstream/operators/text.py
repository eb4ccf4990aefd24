"""Word counts over plain text lines and keyword matching over raw post text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions import hour_start, normalize_term, word_count_tokens


def count_words(lines: DataFrame, column: str = "value") -> DataFrame:
    """``word, count`` over lines split at spaces, CR and LF; case and
    punctuation are kept, so 'you' and 'you?' are different words."""
    words = lines.select(F.explode(word_count_tokens(F.col(column))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def format_word_counts(counts: DataFrame) -> DataFrame:
    """The saved form of word counts: one text line ``(word,count)`` per word."""
    return counts.select(F.format_string("(%s,%d)", "word", "count").alias("value"))


def parse_word_counts(lines: DataFrame) -> DataFrame:
    """Read ``(word,count)`` lines back; the count is the digits after the last comma."""
    pattern = r"(?s)\A\((.*),(\d+)\)\z"  # words may hold characters that end a line elsewhere
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias("word"),
        F.regexp_extract("value", pattern, 2).cast("long").alias("count"),
    )


def watched_terms(keywords: DataFrame) -> list[str]:
    """The distinct watched terms: trimmed, lower-cased, empty ones dropped.

    The list is kept by hand; it is read once to the driver and becomes a literal of
    the matching expression."""
    terms = keywords.select(normalize_term(F.col("term")).alias("t")).where(F.col("t") != "").distinct()
    return sorted(r["t"] for r in terms.collect())


def _term_array(terms: list[str]) -> Column:
    """The terms as one constant, so the expression stays small however long the list."""
    if not terms:
        return F.array().cast("array<string>")
    return F.split(F.lit("\x00".join(terms)), "\x00")


def matched_terms(text: Column, terms: list[str]) -> Column:
    """The terms found literally in the lower-cased text (no word boundary)."""
    lowered = F.lower(text)
    return F.filter(_term_array(terms), lambda t: F.instr(lowered, t) > 0)


def mentions_any(text: Column, terms: list[str]) -> Column:
    """True when the lower-cased text contains some term; null text never matches."""
    if not terms:
        return F.lit(False)
    lowered = F.lower(text)
    return F.coalesce(F.exists(_term_array(terms), lambda t: F.instr(lowered, t) > 0), F.lit(False))


def term_hits(deliveries: DataFrame, terms: list[str]) -> DataFrame:
    """``term, deliveries``: for every term, including unmatched ones, the
    deliveries whose text contains it. Rows of one ``seq`` count once; texts are matched
    before copies are removed, so only sequence numbers and terms are shuffled."""
    hits = deliveries.select("seq", F.explode(matched_terms(F.col("text"), terms)).alias("term")).distinct()
    counts = hits.groupBy("term").agg(F.count(F.lit(1)).alias("deliveries"))
    spark = deliveries.sparkSession
    all_terms = spark.createDataFrame([(t,) for t in terms], "term STRING")
    return all_terms.join(counts, "term", "left").select(
        "term", F.coalesce(F.col("deliveries"), F.lit(0)).cast("long").alias("deliveries")
    )


def term_hits_per_hour(deliveries: DataFrame, terms: list[str]) -> DataFrame:
    """``term, hour_start, alerts``: deliveries whose text contains the term, by the hour
    (UTC) they arrived in. Rows of one ``seq`` count once."""
    hits = deliveries.select(
        "seq", hour_start(F.col("received_at")).alias("hour_start"), F.explode(matched_terms(F.col("text"), terms)).alias("term")
    )
    return hits.distinct().groupBy("term", "hour_start").agg(F.count(F.lit(1)).alias("alerts"))
