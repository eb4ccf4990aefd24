"""Approximate nearest neighbours by inner product, with vantage-point trees.

Each shard of vectors gets one tree. An added component makes all vectors equally
long, so the nearest by distance is the one with the largest inner product. A node
holds a vantage point and the median distance to it; by the triangle inequality a
half cannot hold a better match if the query lies further from the median than its
current k-th distance. ``relax`` divides that distance: above one it prunes more
and may miss some, at one the search is exact. In 64 dimensions distances differ so
little that pruning saves few comparisons before recall suffers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.vector_search import Search, best_columns, best_matches, finite

LEAF_VECTORS = 256


@dataclass
class Node:
    """A part of a shard: a leaf with ``rows``, or a vantage point with two halves."""

    rows: np.ndarray | None = None
    point: np.ndarray | None = None
    median: float = 0.0
    near: Node | None = None
    far: Node | None = None


def build_tree(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """Split by the median distance to a vantage point until parts are small. The
    point is the one furthest from the first, so its distances spread widely."""
    if len(rows) <= LEAF_VECTORS:
        return Node(rows=rows)
    own = vectors[rows]
    point = own[np.argmax(((own - own[0]) ** 2).sum(1))]
    away = np.sqrt(((own - point) ** 2).sum(1))
    median = float(np.median(away))
    inside = away <= median
    if inside.all():  # mostly copies of one vector: nothing to tell apart
        return Node(rows=rows)
    return Node(None, point, median, build_tree(vectors, rows[inside]), build_tree(vectors, rows[~inside]))


def tree_search(relax: float) -> Search:
    """A search of one shard for all queries of a block at once."""

    def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, asking: np.ndarray, k: int):
        squares = (vectors**2).sum(1)
        longest = squares.max()
        level = np.column_stack([vectors, np.sqrt(longest - squares)])
        asked = np.column_stack([queries, np.zeros(len(queries))])
        query_squares = (queries**2).sum(1)
        place = np.zeros((len(queries), k), int)
        scores = np.full((len(queries), k), -np.inf)

        def reach(who: np.ndarray) -> np.ndarray:
            """The distance to the k-th match so far; infinite before there are k."""
            return np.sqrt(np.maximum(query_squares[who] + longest - 2 * scores[who, -1], 0))

        def visit(node: Node, who: np.ndarray) -> None:
            if not len(who):
                return
            if node.rows is not None:
                fresh = queries[who] @ vectors[node.rows].T
                fresh[asking[who][:, None] == ids[node.rows][None, :]] = -np.inf
                places = np.concatenate([place[who], np.broadcast_to(node.rows, fresh.shape)], 1)
                both = np.concatenate([scores[who], fresh], 1)
                by_place = np.argsort(places, axis=1, kind="stable")
                places, both = np.take_along_axis(places, by_place, 1), np.take_along_axis(both, by_place, 1)
                best = best_columns(both, k)
                place[who], scores[who] = np.take_along_axis(places, best, 1), np.take_along_axis(both, best, 1)
                return
            away = np.sqrt(((asked[who] - node.point) ** 2).sum(1)) - node.median
            inside = away <= 0
            visit(node.near, who[inside])
            visit(node.far, who[~inside])
            open_still = np.abs(away) <= reach(who) / relax * (1 + 1e-9) + 1e-9
            visit(node.far, who[inside & open_still])
            visit(node.near, who[~inside & open_still])

        visit(build_tree(level, np.arange(len(vectors))), np.arange(len(queries)))
        return place, scores

    return search


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, relax: float = 5.0) -> DataFrame:
    """``query_id, rank, id, score``: about the ``k`` largest inner products of each
    query with the vectors (``id``, ``vector``) of other ids, nearest first.

    Scores are exact, in double precision. Vectors that are null, empty or zero or
    hold a null or non-finite component take no part, neither as queries nor as
    candidates; with fewer than ``k`` candidates all are returned."""
    usable = vectors.where(finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    return best_matches(usable, is_query, k, tree_search(relax), "double")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the 20 nearest embeddings of every
    embedding whose id is divisible by 20."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    vectors = rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")
