"""Graph jobs over the hashtag co-occurrence graph of current posts.

Vertices are tags; an undirected edge links two tags carried by the same
current post, weighted by the number of such posts. Both algorithms iterate
with DataFrame joins and aggregations, and cut the lineage every few rounds
with ``checkpoint()`` into the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions import distinct_tag_pieces
from tagstream.operators.components import component_roots
from tagstream.operators.hashtags import hashtag_pairs
from tagstream.session import shared_dir

# Each round reads the previous one twice, so the plan doubles per round until
# a checkpoint cuts it; three rounds keep planning cheap without writing every round.
CHECKPOINT_EVERY = 3


def tag_vertices(current: DataFrame) -> DataFrame:
    """Every distinct tag among the current posts."""
    return current.select(F.explode(distinct_tag_pieces(F.col("hashtags"))).alias("tag")).distinct()


def tag_edges(current: DataFrame) -> DataFrame:
    """Both directions of every co-occurrence edge: ``src, dst, w``."""
    pairs = hashtag_pairs(current)
    forward = pairs.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), F.col("posts").alias("w"))
    backward = pairs.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"), F.col("posts").alias("w"))
    return forward.unionByName(backward)


def tag_stars(current: DataFrame) -> DataFrame:
    """``u, v``: each tag of a post linked to the post's least tag. Connects the same
    tags as all pairs would, with one edge a tag."""
    tags = current.select(distinct_tag_pieces(F.col("hashtags")).alias("tags"))
    return tags.select(F.explode("tags").alias("u"), F.array_min("tags").alias("v"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``tag, component, size``: component is the least tag (code point order)
    of the vertex's connected component under ``edges`` (``u``, ``v``)."""
    roots = component_roots(edges)
    labels = vertices.join(roots, vertices["tag"] == roots["node"], "left").select(
        "tag", F.coalesce("root", "tag").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("tag", "component", "size")


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
) -> DataFrame:
    """``tag, rank``: weighted PageRank with the mass of vertices without edges
    spread evenly, iterated until no score moves by more than ``tolerance``
    relative to itself. Scores sum to 1; without vertices there are no rows.

    Each round is one job: it computes the new scores, caches them
    (checkpointing every few rounds) and reads back two numbers, the largest
    relative change and the mass of vertices without edges, which the next
    round spreads evenly. The error after stopping is about 0.85 / 0.15 times
    the last change; measured on the tag graph it stays close to the last
    change itself, so the default tolerance leaves a wide margin below 1e-6."""
    shared_dir(vertices.sparkSession)
    n = vertices.count()
    if not n:
        return vertices.select("tag", F.lit(0.0).alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    # Checkpointed once, so no round re-plans the lineage that built the graph.
    links = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
        .checkpoint()
    )
    has_edges = out_weight.select(F.col("src").alias("tag"), F.lit(True).alias("linked"))
    ranks = (
        vertices.join(has_edges, "tag", "left")
        .select("tag", F.coalesce("linked", F.lit(False)).alias("linked"), F.lit(1.0 / n).alias("rank"))
        .checkpoint()
    )
    dangling = ranks.where(~F.col("linked")).agg(F.sum("rank").alias("d")).first()["d"] or 0.0
    rounds, held = 0, None
    while True:
        contrib = (
            links.join(ranks.select(F.col("tag").alias("src"), F.col("rank").alias("r")), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("r") * F.col("share")).alias("c"))
        )
        base = (1 - damping) / n + damping * dangling / n
        updated = ranks.join(contrib, ranks.tag == contrib.dst, "left").select(
            "tag",
            "linked",
            (F.lit(base) + damping * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("old"),
        )
        rounds += 1
        kept = updated.checkpoint() if rounds % CHECKPOINT_EVERY == 0 else updated.persist()
        updated = kept
        step = updated.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("moved"),
            F.sum(F.when(~F.col("linked"), F.col("rank"))).alias("dangling"),
        ).first()
        if held is not None:
            held.unpersist()
        held = kept
        ranks = updated.select("tag", "linked", "rank")
        dangling = step["dangling"] or 0.0
        if step["moved"] is None or step["moved"] < tolerance:
            break
    return ranks.select("tag", "rank")
