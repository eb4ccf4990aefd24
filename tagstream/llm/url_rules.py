"""URL filters: many pattern rules, of which each URL tries only a few.

A rule names a host and the start of a path, like ``example.com/en/``. It fits that
host and all its subdomains. Every rule is filed under the rarest of its literal
tokens, counted over the URLs at hand; a URL fetches the rules filed under its own
tokens, and only those run their regular expression. The longest that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = "[A-Za-z0-9]+"

LANGUAGE_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case;
    empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: Column, pattern: str) -> Column:
    """The distinct tokens of a text, and the empty one that rules without any use."""
    return F.array_distinct(F.concat(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array(F.lit(""))))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, which replace columns
    of those names.

    ``rules`` has ``rule``, a host and a path from its ``/`` on, and ``verdict``. Where
    no rule fits, ``rule`` is null and the verdict is ``otherwise``. Null URLs and those
    without ``://`` have an empty host and path and fit no rule. Each distinct URL is
    judged once; of equal rules with different verdicts the greater verdict wins."""
    urls = pages.select(F.col(url_col).alias("judged")).where("judged is not null").distinct()
    urls = urls.select("judged", F.concat(url_host(F.col("judged")), url_path(F.col("judged"))).alias("address"))
    own = urls.select("judged", "address", F.explode(_tokens(F.col("address"), TOKEN)).alias("token"))

    # A rule's last token may go on in a URL, so only tokens with an end count.
    filed = rules.select("rule", "verdict", F.explode(_tokens(F.col("rule"), f"{TOKEN}(?=[^A-Za-z0-9])")).alias("token"))
    uses = own.join(filed.select("token").distinct(), "token").groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    cost = F.struct((F.col("token") == "").alias("any"), F.coalesce("uses", F.lit(0)).alias("uses"), "token")
    index = filed.join(uses, "token", "left").groupBy("rule", "verdict").agg(F.min(cost).alias("best"))
    literal = F.concat(F.lit(r"\A(?:[^/]*\.)?\Q"), F.col("rule"), F.lit(r"\E"))
    index = index.select("rule", "verdict", F.col("best.token").alias("token"), literal.alias("pattern"))

    longest = F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("won")
    judged = own.join(index, "token").where("address rlike pattern").groupBy("judged").agg(longest)
    added = ("host", "path", "rule", "verdict")
    kept = [f"p.`{c}`" for c in pages.columns if c not in added]
    url = F.col(f"p.`{url_col}`")
    return (
        pages.alias("p")
        .join(judged.alias("j"), url == F.col("j.judged"), "left")
        .select(
            *kept,
            url_host(url).alias("host"),
            url_path(url).alias("path"),
            F.col("j.won.rule").alias("rule"),
            F.coalesce("j.won.verdict", F.lit(otherwise)).alias("verdict"),
        )
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page under ``LANGUAGE_RULES``."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(LANGUAGE_RULES, "rule string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
