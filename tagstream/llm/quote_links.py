"""Conversations rebuilt from quotations.

Replies quote what they answer with one ``>`` a level. Each run of quoted lines is
normalised, hashed and looked up among the runs that messages wrote themselves, and line
by line where no message wrote all of it and nothing else. The messages found
tell whom a reply answers; chains of answers make conversations, whose messages are
returned in reply order without the quoted lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.session import new_run_dir, shared_dir

QUOTE_MARKS = r"\A[ \t]*(?:>[ \t]*)+"
LINE_BREAK = "\r?\n"


def normalised(line: Column) -> Column:
    """Letters and digits in lower case, all else one space."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def own_lines(text: Column) -> Column:
    """A text without its quoted lines and without line breaks at its ends."""
    own = F.filter(F.split(text, LINE_BREAK), lambda line: ~line.rlike(QUOTE_MARKS))
    return F.trim(F.array_join(own, "\n"), F.lit("\n"))


def quoted_runs(messages: DataFrame) -> DataFrame:
    """``scope, place, level, key, chars, lines`` of each run of lines of one quote level
    (0: a message's own) in ``messages`` (``scope``, ``place``, ``text``).

    ``lines`` holds a hash of each normalised line and its length without quote marks;
    lines without a letter or digit are left out. ``key`` is a hash of the whole run."""
    marked = F.transform(
        F.split("text", LINE_BREAK),
        lambda line: F.struct(line.alias("line"), F.regexp_extract(line, QUOTE_MARKS, 0).alias("marks")),
    )
    plain = F.transform(
        marked,
        lambda m: F.struct(
            F.regexp_count(m["marks"], F.lit(">")).alias("level"),
            normalised(m["line"]).alias("plain"),
            (F.length(m["line"]) - F.length(m["marks"])).alias("chars"),
        ),
    )
    lines = F.transform(
        F.filter(plain, lambda p: p["plain"] != ""),
        lambda p: F.struct(p["level"].alias("level"), F.xxhash64(p["plain"]).alias("key"), p["chars"].alias("chars")),
    )
    found = messages.select("scope", "place", lines.alias("lines"))
    changes = F.transform(
        "lines", lambda line, i: F.when((i == 0) | (line["level"] != F.get("lines", i - 1)["level"]), i + 1)
    )
    found = found.withColumn("first", F.filter(changes, lambda i: i.isNotNull()))
    end = F.size("lines") + 1
    runs = F.transform("first", lambda start, i: F.slice("lines", start, F.coalesce(F.get("first", i + 1), end) - start))
    return found.select("scope", "place", F.explode(runs).alias("run")).select(
        "scope",
        "place",
        F.col("run")[0]["level"].alias("level"),
        F.xxhash64("run.key").alias("key"),
        F.aggregate("run.chars", F.lit(0), lambda total, n: total + n).alias("chars"),
        F.arrays_zip(F.col("run.key").alias("key"), F.col("run.chars").alias("chars")).alias("lines"),
    )


def latest_writers(rows: DataFrame) -> DataFrame:
    """The quoted ``rows`` (``level`` above 0) with ``answers``: the latest earlier place
    of their scope that wrote the same key itself, null where there is none."""
    # At one place quoted rows come first, so a message never answers itself.
    order = Window.partitionBy("scope", "key").orderBy("place", F.col("level") == 0)
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("answers", F.max(F.when(F.col("level") == 0, F.col("place"))).over(before)).where("level > 0")


def reply_links(runs: DataFrame, folder: str) -> DataFrame:
    """``scope, place, answers``: for each message the earlier one it quotes.

    ``runs`` comes from :func:`quoted_runs`; ``folder`` takes a work table. A quoted run
    belongs to the latest earlier message of its scope that wrote the same run. Where none
    did, as when only part of a message is quoted, the latest earlier writer of each line
    is sought, and the earliest of these is taken: who wrote all the lines cannot be later,
    so greetings and signatures that others wrote since do not lead astray. Of the messages
    a reply quotes, that of the outermost level counts, then the one with the most quoted
    characters, then the latest."""
    latest_writers(runs.drop("lines")).write.parquet(f"{folder}/whole")
    whole = runs.sparkSession.read.parquet(f"{folder}/whole")
    partial = runs.where("level > 0").join(whole.where("answers is null"), ["scope", "place", "level", "key"], "left_semi")
    line = ["scope", "place", "level", F.col("key").alias("run"), F.explode("lines").alias("line")]
    columns = ["scope", "place", "level", "run", "line.key", "line.chars"]
    sought = partial.select(*line).select(*columns)
    written = runs.where("level = 0").select(*line).select(*columns).join(sought, ["scope", "key"], "left_semi")
    parts = latest_writers(sought.unionByName(written)).where("answers is not null")
    parts = parts.groupBy("scope", "place", "level", "run").agg(F.min("answers").alias("answers"), F.sum("chars").alias("chars"))
    quoted = whole.where("answers is not null").drop("key").unionByName(parts.drop("run"))
    weighed = quoted.groupBy("scope", "place", "level", "answers").agg(F.sum("chars").alias("chars"))
    best = F.max(F.struct(-F.col("level"), "chars", "answers")).alias("best")
    return weighed.groupBy("scope", "place").agg(best).select("scope", "place", F.col("best.answers").alias("answers"))


def conversation_roots(links: DataFrame) -> DataFrame:
    """``scope, place, answers, thread, depth``: the first message of each chain of
    answers and how many answers away it is. Each round doubles the distance looked back."""
    shared_dir(links.sparkSession)
    found = links.select("scope", "place", "answers", F.col("answers").alias("thread"), F.lit(1).alias("depth")).checkpoint()
    while True:
        above = found.select("scope", F.col("place").alias("thread"), F.col("thread").alias("further"), F.col("depth").alias("more"))
        joined = found.join(above, ["scope", "thread"], "left")
        found = joined.select(
            "scope",
            "place",
            "answers",
            F.coalesce("further", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("further").isNotNull().alias("moved"),
        ).checkpoint()
        if found.where("moved").isEmpty():
            return found.drop("moved")


def link_quotations(
    messages: DataFrame, scope_col: str = "conv_id", place_col: str = "turn", text_col: str = "text"
) -> DataFrame:
    """Every row of ``messages`` with ``answers``, ``thread``, ``depth`` and ``own_text``,
    which replace columns of those names.

    Messages are sought within a scope, such as a mailbox or channel, and in the order
    of ``place_col``. ``answers`` is the place of the message a reply quotes, null where
    there is none; ``thread`` the place of the first message of its conversation, itself
    included; ``depth`` how many answers lie between. Sorting by scope, thread, depth
    and place gives reply order. ``own_text`` is the text without quoted lines, null for
    null. Messages without a scope or place answer nothing and have no thread. Rows that
    share scope and place count as one message."""
    added = ("answers", "thread", "depth", "own_text")
    kept = [c for c in messages.columns if c not in added]
    named = messages.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
        F.col(f"`{scope_col}`").alias("scope"),
        F.col(f"`{place_col}`").alias("place"),
        F.col(f"`{text_col}`").alias("text"),
    )
    folder = new_run_dir(messages.sparkSession, "quotations")
    quoted_runs(named.where("scope is not null and place is not null")).write.parquet(f"{folder}/runs")
    found = conversation_roots(reply_links(messages.sparkSession.read.parquet(f"{folder}/runs"), folder))
    # Quoted lines go before the join, which then moves only what each message wrote itself.
    own = named.select("row", "scope", "place", own_lines(F.col("text")).alias("own_text"))
    return (
        own.alias("m")
        .join(found.alias("f"), F.expr("m.scope = f.scope AND m.place = f.place"), "left")
        .select(
            *(F.col(f"m.row.`{c}`").alias(c) for c in kept),
            "f.answers",
            F.coalesce("f.thread", F.when(F.col("m.scope").isNotNull(), F.col("m.place"))).alias("thread"),
            F.coalesce("f.depth", F.lit(0)).alias("depth"),
            "m.own_text",
        )
    )
