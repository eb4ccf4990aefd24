"""Exact top-k by inner product, with a table of distances to pivots.

Each shard takes the distance of every vector to a few dozen pivots. Vectors near the
same pivot form groups, and of each group the table keeps the range of its distances to
every pivot. How far a query's own distance to a pivot lies outside that range is a lower
bound of its distance to all of the group, hence gives an upper bound of their inner
products. Groups are scored from the greatest bound on, for several queries in one matrix
product, and a query skips each group whose bound lies below the k-th score it has found.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.vector_search import best_matches, finite

PIVOTS = 32
GROUP_VECTORS = 512
QUERIES_AT_ONCE = 32


def squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def choose_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is the furthest from those chosen."""
    squares = squared_lengths(vectors)

    def away_from(i: int) -> np.ndarray:
        return squares + squares[i] - 2 * (vectors @ vectors[i])

    chosen, away = [0], away_from(0)
    while len(chosen) < min(count, len(vectors)) and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, away_from(chosen[-1]))
    return vectors[chosen]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = a @ b.T
    squares *= -2
    squares += squared_lengths(a)[:, None]
    squares += squared_lengths(b)
    return np.sqrt(np.maximum(squares, 0, out=squares), out=squares)


def grouped(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The positions of the vectors with neighbours side by side, where each group starts
    among them, and the least and greatest distance of each group to each pivot."""
    table = distances(vectors, pivots)
    order = np.lexsort((table.min(1), table.argmin(1)))
    starts = np.arange(0, len(order), GROUP_VECTORS)
    nearest = np.stack([np.minimum.reduceat(away[order], starts) for away in table.T], axis=1)
    furthest = np.stack([np.maximum.reduceat(away[order], starts) for away in table.T], axis=1)
    return order, starts, nearest, furthest


def pivot_search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, asking: np.ndarray, k: int):
    """The exact best ``k`` of one shard for each query. Vectors hold whole numbers, so
    products are exact; bounds get a margin for the rounding of roots."""
    pivots = choose_pivots(vectors, PIVOTS)
    order, starts, nearest, furthest = grouped(vectors, pivots)
    longest = np.maximum.reduceat(squared_lengths(vectors)[order], starts)
    asked, query_squares = distances(queries, pivots), squared_lengths(queries)
    place = np.zeros((len(queries), k), int)
    best = np.full((len(queries), k), -np.inf)
    alike = np.argsort(asked.argmin(1), kind="stable")
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        batch = alike[first : first + QUERIES_AT_ONCE]
        own = asked[batch, None]
        apart = np.maximum(nearest - own, own - furthest).max(2).clip(0)
        squares = longest + query_squares[batch, None]
        bounds = (squares - apart**2) / 2 + 1e-12 * squares
        scores = np.full((len(batch), len(order)), -np.inf)
        least = np.full(len(batch), -np.inf)  # no k-th score is below this
        for group in np.argsort(-bounds.max(0)):
            asks = np.flatnonzero(bounds[:, group] >= least)
            if not len(asks):
                continue
            columns = slice(starts[group], starts[group] + GROUP_VECTORS)
            members = order[columns]
            products = queries[batch[asks]] @ vectors[members].T
            products[asking[batch[asks], None] == ids[members]] = -np.inf
            scores[asks, columns] = products
            if len(members) >= k:
                least[asks] = np.maximum(least[asks], np.partition(products, -k, axis=1)[:, -k])
        query, column = np.nonzero(scores >= least[:, None])
        found, values = order[column], scores[query, column]
        ranked = np.lexsort((found, -values, query))
        query, found, values = query[ranked], found[ranked], values[ranked]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < k
        place[batch[query[kept]], rank[kept]] = found[kept]
        best[batch[query[kept]], rank[kept]] = values[kept]
    return place, best


def top_products(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """``query_id, rank, id, score``: exactly the ``k`` largest inner products of
    each query with the whole-number vectors (``id``, ``vector``) of other ids,
    largest first, equal ones by the smaller id.

    Vectors that are null or empty or hold a null or non-finite component take no
    part; with fewer than ``k`` candidates all are returned."""
    return best_matches(vectors.where(finite(F.col("vector"))), is_query, k, pivot_search, "long")


def top_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: embeddings as whole 64ths, rounded down;
    the 20 best matches of every embedding whose id is divisible by 20."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where(finite(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    vectors = rows.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return top_products(vectors, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")
