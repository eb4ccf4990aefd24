"""Removing runs of lines that a document shares with an earlier one.

The lines of all documents form sequences of line ids. Prefix doubling sorts their
suffixes: after round k suffixes are ranked by their first 2^k lines, and those of
equal rank form an interval of the suffix array whose common prefix is at least that
long.

Every repeated run that is long enough to go is covered by the shortest such runs that start
or end at its lines. Two ranks name each of them exactly, one from its start and one up to
its end, of the greatest 2^k lines that fit. Of equal ones all but the first are copies, and
copies that overlap or touch make up the maximal repeated runs. So doubling ends with the
longest of these short runs, however long the copied passages are.

A suffix that is alone in its interval cannot repeat at any greater length and is
dropped, so lines that occur once are never ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.ngram_join import possibly_in
from tagstream.session import new_run_dir, shared_dir

MIN_CHARS = 40
RANK_SLICES = 256


def _first_ranks(lines: DataFrame) -> DataFrame:
    """``line, rank`` of lines that occur more than once: how many suffixes start with
    a lesser line. Counted within ranges of line ids and then across them."""
    uses = lines.groupBy("line").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    uses = uses.withColumn("range", F.shiftright("line", 48))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # at most 2^16 ranges
    offsets = uses.groupBy("range").agg(F.sum("uses").alias("held"))
    offsets = offsets.select("range", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("range").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    place = F.coalesce(F.sum("uses").over(inside), F.lit(0))
    return uses.withColumn("place", place).join(offsets, "range").select("line", (F.col("offset") + F.col("place")).alias("rank"))


def _next_ranks(suffixes: DataFrame, length: int, total: int) -> DataFrame:
    """Suffixes ranked by twice as many lines; those without an equal are gone. ``total`` is
    above all ranks. The suffixes of one rank are put in order within slices and then across
    them, so a line that starts very many of them is ranked by many tasks."""
    ahead = suffixes.select("doc", (F.col("at") - length).alias("at"), F.col("rank").alias("then"))
    pairs = suffixes.join(ahead, ["doc", "at"])
    groups = pairs.groupBy("rank", "then").agg(F.count(F.lit(1)).alias("uses"))
    groups = groups.withColumn("slice", F.floor(F.col("then") * RANK_SLICES / total))
    earlier = Window.partitionBy("rank").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = groups.groupBy("rank", "slice").agg(F.sum("uses").alias("held"))
    slices = slices.select("rank", "slice", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))
    lesser = Window.partitionBy("rank", "slice").orderBy("then").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("place", F.coalesce(F.sum("uses").over(lesser), F.lit(0))).where("uses > 1")
    refined = (F.col("rank") + F.col("offset") + F.col("place")).alias("refined")
    named = groups.join(slices, ["rank", "slice"]).select("rank", "then", refined)
    return pairs.join(named, ["rank", "then"]).select("doc", "at", F.col("refined").alias("rank"))


def _shortest_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """``doc, first, last``: for each of ``lines`` the shortest runs of at least ``min_chars``
    characters that start and that end with it. ``begin`` and ``until`` count the
    characters before and up to the end of each line."""
    kinds = F.array(
        # The first line by whose end a run from here is long enough, and the last from which one to here is.
        F.struct(F.lit("to").alias("kind"), F.col("until").alias("chars"), F.col("at").alias("found"), F.lit(1).alias("turn")),
        F.struct(F.lit("to").alias("kind"), (F.col("begin") + min_chars).alias("chars"), F.lit(None).alias("found"), F.lit(0).alias("turn")),
        F.struct(F.lit("from").alias("kind"), (-F.col("begin")).alias("chars"), F.col("at").alias("found"), F.lit(1).alias("turn")),
        F.struct(F.lit("from").alias("kind"), (min_chars - F.col("until")).alias("chars"), F.lit(None).alias("found"), F.lit(0).alias("turn")),
    )
    place = F.when(F.col("kind") == "to", F.col("at")).otherwise(-F.col("at"))
    ahead = Window.partitionBy("doc", "kind").orderBy("chars", "turn", place).rowsBetween(0, Window.unboundedFollowing)
    met = lines.select("doc", "at", F.inline(kinds)).withColumn("other", F.first("found", ignorenulls=True).over(ahead))
    asked = met.where("turn = 0 and other is not null")
    return asked.select("doc", F.least("at", "other").alias("first"), F.greatest("at", "other").alias("last")).distinct()


def _copies(runs: DataFrame, suffixes: DataFrame, length: int) -> DataFrame:
    """Those of ``runs``, which have ``length`` to twice as many lines, that occur earlier."""
    start = suffixes.select("doc", F.col("at").alias("first"), F.col("rank").alias("head"))
    end = suffixes.select("doc", (F.col("at") + length - 1).alias("last"), F.col("rank").alias("tail"))
    named = runs.join(start, ["doc", "first"]).join(end, ["doc", "last"]).withColumn("lines", F.col("last") - F.col("first"))
    name = ["head", "tail", "lines"]
    originals = named.groupBy(*name).agg(F.min(F.struct("doc", "first")).alias("original"), F.count(F.lit(1)).alias("uses"))
    later = named.join(originals.where("uses > 1"), name).where(F.struct("doc", "first") != F.col("original"))
    return later.select("doc", "first", "last")


def _merged(runs: DataFrame) -> DataFrame:
    """Runs of a document joined where they overlap or touch."""
    order = Window.partitionBy("doc").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("first") > reached + 1).cast("int"), F.lit(1))
    return (
        runs.withColumn("apart", apart)
        .withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select("doc", "first", "last")
    )


def repeated_runs(lines: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc, first, last``: the lines of each ``doc`` that belong to a run of at least
    ``min_chars`` characters which also occurs earlier, in a lesser ``doc`` or further up.

    ``lines`` has ``doc`` (any orderable type), ``at`` (from 0), ``line`` (a hash) and
    ``chars``. The runs returned neither overlap nor touch."""
    shared_dir(lines.sparkSession)
    so_far = Window.partitionBy("doc").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        lines.join(_first_ranks(lines), "line")
        .dropDuplicates(["doc", "at"])
        .withColumn("until", F.sum("chars").over(so_far))
        .select("doc", "at", "rank", (F.col("until") - F.col("chars")).alias("begin"), "until")
        .checkpoint()
    )
    runs = _shortest_runs(ranked, max(min_chars, 1)).checkpoint()
    longest, total = runs.agg(F.max(F.col("last") - F.col("first") + 1)).first()[0], ranked.count()
    spark, folder = lines.sparkSession, new_run_dir(lines.sparkSession, "line-copies")
    suffixes, length, size = ranked.select("doc", "at", "rank"), 1, F.col("last") - F.col("first") + 1
    runs.select("doc", "first", "last").limit(0).write.parquet(folder)
    while longest and length <= longest:
        # Written at once, so that no plan grows with the number of rounds.
        due = runs.where((size >= length) & (size < 2 * length))
        _copies(due, suffixes, length).write.mode("append").parquet(folder)
        if 2 * length <= longest:
            # Equal runs are equally long, so documents without longer ones are done.
            longer = runs.where(size >= 2 * length).select("doc").distinct()
            suffixes = _next_ranks(suffixes.join(longer, "doc", "left_semi"), length, total).checkpoint()
            if suffixes.isEmpty():
                break
        length *= 2
    return _merged(spark.read.parquet(folder))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) without the line runs that
    an earlier document, or the same one further up, already holds.

    Documents come in the order of their id, null last, then of a hash of their text;
    rows equal in both are one document and are treated alike. Runs below ``min_chars``
    characters stay. A document that loses all its lines goes; null and empty texts
    stay as they are."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "line-runs")
    doc = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_key")).alias("doc")
    split = docs.select(doc, F.posexplode(F.split("text", "\n")).alias("at", "line"))
    split.select("doc", "at", F.xxhash64("line").alias("line"), F.length("line").alias("chars")).write.parquet(f"{folder}/lines")
    runs = repeated_runs(spark.read.parquet(f"{folder}/lines"), min_chars)
    cuts = runs.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("cuts"))
    cuts.select("doc", "doc.text_key", "cuts").write.parquet(f"{folder}/cuts")
    cuts = spark.read.parquet(f"{folder}/cuts")

    # Most documents have no cut and stay where they are; only the others are joined.
    own = docs.select(doc, F.xxhash64("text").alias("text_key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    left = possibly_in(own, cuts).join(cuts.select("doc", "cuts"), "doc", "left")
    lines = F.split("row.text", "\n")
    # What stays lies between the end of one cut and the start of the next.
    starts = F.concat(F.array(F.lit(0)), F.transform("cuts", lambda c: c["last"] + 1))
    ends = F.concat(F.transform("cuts", lambda c: c["first"]), F.array(F.size("lines")))
    kept = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice("lines", a + 1, b - a)))
    left = left.withColumn("lines", F.when(F.col("cuts").isNotNull(), lines))
    left = left.withColumn("kept", F.when(F.col("cuts").isNotNull(), kept)).where("cuts is null or size(kept) > 0")
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(F.array_join("kept", "\n"))
    cut = left.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns))
    return possibly_in(own, cuts, "left_anti").select("row.*").unionByName(cut)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without repeated line runs, and the length of what is left."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
