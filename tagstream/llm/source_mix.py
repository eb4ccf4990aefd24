"""Mixing sources to target weights, with no source repeated too often.

A mix of a given size is shared among sources by weight. A source whose share
exceeds what it may repeat is held there, and the excess goes to the others by
weight, until no share is too large. Each source then gives whole repetitions of
all its documents and, of a seeded random order, as many more as its share needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.session import new_run_dir, shared_dir

WORD = r"[^\x20\x09-\x0D]+"
DRAW_BITS, STEP_BITS = 30, 10


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_to_weights(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """``sources`` (``source_size``, ``weight`` and others) with ``target``: shares of
    ``total`` by weight, none above ``max_epochs`` times the source's size.

    Each round reads back two sums; the level of the unheld sources only rises, so
    rounds end once no further source is held."""
    limit = F.col("source_size") * float(max_epochs)
    share = F.col("weight").cast("double")
    level = total / (sources.agg(F.sum(share)).first()[0] or 1.0)
    while True:
        held = share * level >= limit
        fixed, free = sources.agg(F.sum(F.when(held, limit)), F.sum(F.when(~held, share))).first()
        if not free or (total - (fixed or 0.0)) / free <= level * (1 + 1e-12):
            break
        level = (total - (fixed or 0.0)) / free
    return sources.withColumn("target", F.least(limit, share * level))


def _measures(docs: DataFrame, seed: int) -> dict[str, Column]:
    """A document's ``text_key``, its ``size`` in words and its place in the seeded order."""
    text_key = F.xxhash64("text")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", text_key), F.lit(1 << DRAW_BITS))
    return {"text_key": text_key, "size": word_count(F.col("text")), "draw": draw}


def _plan_mix(docs: DataFrame, weights: DataFrame, share_of_all: float, max_epochs: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """The measures of every document, and one row for each source: what it gives, as whole
    repetitions, the place in its order up to which documents come once more, and the rest."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "mix")
    measures = [c.alias(name) for name, c in _measures(docs, seed).items()]
    docs.select("doc_id", "source", *measures).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s")
    weighed = sources.join(weights.select("source", "weight").alias("w"), F.expr("s.source <=> w.source"), "left").select(
        "s.source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")
    )
    weighed.write.parquet(f"{folder}/sources")
    weighed = spark.read.parquet(f"{folder}/sources")
    total = share_of_all * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    epochs = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    filled = (
        fill_to_weights(weighed, total, max_epochs)
        .withColumn("whole", F.floor(epochs + 1e-12).cast("int"))
        .withColumn("rest", F.greatest(F.round(F.col("target") - F.col("whole") * F.col("source_size")), F.lit(0)))
    )
    # As a written table its size is known, so Spark sends it to the documents if it is small.
    _draw_cuts(sized, filled).write.parquet(f"{folder}/cuts")
    return sized, spark.read.parquet(f"{folder}/cuts")


def _draws(size: Column, draw: Column) -> tuple[Column, Column]:
    """How often the mix takes a document whole, and how many of its words once more."""
    extra = F.when(draw < F.col("c.cut"), size).when(draw == F.col("c.cut"), F.least(size, F.col("c.rest").cast("long")))
    extra = F.coalesce(extra, F.lit(0).cast("long"))
    full = (extra == size) & (size > 0)
    return F.col("c.whole") + full.cast("int"), F.when(full, F.lit(0).cast("long")).otherwise(extra)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share_of_all: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """``doc_id, source, text_key, size, source_size, target, copies, part, taken``
    for every row of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weights`` holds a ``weight`` for each ``source``, null included; a source
    without one gets nothing. ``size`` counts the words of a text. ``target`` is what
    the row's source gives to a mix of ``share_of_all`` times all words. The mix takes
    the document ``copies`` times whole, and once more its first ``part`` words: at
    most one document of a source is cut, to meet the target. ``taken`` is the sum.
    The same rows and seed give the same mix; rows equal in id and text are drawn
    together. Empty and null texts have size 0 and give no words."""
    sized, cuts = _plan_mix(docs, weights, share_of_all, max_epochs, seed)
    copies, part = _draws(F.col("d.size"), F.col("d.draw"))
    drawn = sized.alias("d").join(cuts.alias("c"), F.expr("d.source <=> c.source"))
    return drawn.select(
        "doc_id", "d.source", "text_key", "size", "source_size", "target", copies.alias("copies"), part.alias("part")
    ).withColumn("taken", F.col("copies") * F.col("size") + F.col("part"))


def _draw_cuts(sized: DataFrame, filled: DataFrame) -> DataFrame:
    """``filled`` with ``cut``: documents drawn below it hold just under ``rest`` words
    of their source; ``rest`` becomes what is still missing.

    The cut is found digit by digit: each step sums the words of at most 2^10 cells
    a source, so no source's documents are ever sorted or gathered."""
    shared_dir(sized.sparkSession)
    cuts = filled.withColumn("cut", F.lit(0).cast("long")).checkpoint()
    for shift in range(DRAW_BITS - STEP_BITS, -1, -STEP_BITS):
        inside = F.expr(f"d.source <=> c.source AND shiftright(d.draw, {shift + STEP_BITS}) = c.cut")
        cells = (
            sized.alias("d")
            .join(cuts.select("source", "cut").alias("c"), inside)
            .groupBy("d.source", F.shiftright("draw", shift).alias("cell"))
            .agg(F.sum("size").alias("words"))
        )
        so_far = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
        cells = cells.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
        reached = (
            cells.alias("e")
            .join(cuts.select("source", "rest").alias("c"), F.expr("e.source <=> c.source AND e.before <= c.rest"))
            .groupBy("e.source")
            .agg(F.max(F.struct("cell", "before")).alias("last"))
        )
        cuts = (
            cuts.alias("c")
            .join(reached.alias("r"), F.expr("c.source <=> r.source"), "left")
            .withColumn("new_cut", F.coalesce("last.cell", F.shiftleft("cut", STEP_BITS)))
            .withColumn("new_rest", F.col("rest") - F.coalesce("last.before", F.lit(0)))
            .select("c.source", "source_size", "weight", "target", "whole", F.col("new_rest").alias("rest"), F.col("new_cut").alias("cut"))
            .checkpoint()
        )
    return cuts


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """``source, weight``: the sources of ``docs`` by code point, null last, with the
    weights of ``cycle`` in turn. Only the distinct source names are put in order."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    turn = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    return docs.select("source").distinct().select("source", turn.alias("weight"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of 150% of all words takes of every document, with no source
    repeated more than twice."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    mixed = mix_sources(docs, cycled_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "part")


def repeat_to_mix(docs: DataFrame, weights: DataFrame, share_of_all: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it. Only whole documents:
    the one that would be cut comes whole if the mix takes at least half of it.
    Documents without words stay once."""
    _, cuts = _plan_mix(docs, weights, share_of_all, max_epochs, seed=0)
    measures = _measures(docs, seed=0)
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    own = docs.select(whole, measures["size"].alias("size"), measures["draw"].alias("draw")).alias("d")
    copies, part = _draws(F.col("d.size"), F.col("d.draw"))
    times = F.when(F.col("d.size") == 0, 1).otherwise(copies + (2 * part >= F.col("d.size")).cast("int"))
    taken = own.join(cuts.alias("c"), F.expr("d.row.source <=> c.source")).select("row", times.alias("times")).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
