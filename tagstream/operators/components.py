"""Connected components of any graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.session import shared_dir


def component_roots(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node on an edge of ``edges`` (``u``, ``v``, of any
    one orderable type): ``root`` is the least node of its connected component.
    Edges with a null end and loops add nothing.

    Alternates the large-star and small-star steps, which hang every node's
    neighbours on its least neighbour. Rounds grow with the logarithm of the
    longest chain, the edge list never grows, and no step gathers the
    neighbours of a node in one row."""
    shared_dir(edges.sparkSession)
    pairs = (
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while (state := _checksum(pairs)) != seen:
        seen = state
        pairs = _small_star(_large_star(pairs)).checkpoint()
    roots = pairs.select(F.col("v").alias("node")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        roots.withColumn("root", F.col("node"))
    )


def _checksum(pairs: DataFrame) -> tuple:
    spread = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(spread)).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link each node's greater neighbours to the least of the node and its neighbours."""
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link each node and its lesser neighbours to the least of them."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    others = pairs.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
