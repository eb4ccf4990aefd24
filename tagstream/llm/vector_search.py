"""What the vector searches share: usable vectors, dealing queries and candidates
to tasks of bounded size, and merging each query's best."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 16_384
QUERY_BLOCK = 8_192

# Takes candidates, queries and how many to find; gives for each query the
# positions and scores of its best candidates.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def finite(vector: Column) -> Column:
    """Whether a vector has components, all of them numbers."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & usable


def best_matches(vectors: DataFrame, is_query: Column, k: int, search: Search, score_type: str) -> DataFrame:
    """``query_id, rank, id, score``: for each row of ``vectors`` (``id``, ``vector``)
    that ``is_query`` holds for, the ``k`` best of all rows with another id.

    Candidates are dealt by a hash of their id to shards of about
    ``SHARD_VECTORS``, queries to blocks of about ``QUERY_BLOCK``; each shard meets
    each block in one task. Vectors of different lengths never meet. Rows without
    an id take no part; equal scores go by the smaller id."""
    usable = vectors.where(F.col("id").isNotNull()).withColumn("query", F.coalesce(is_query, F.lit(False)))
    total, asked = usable.agg(F.count(F.lit(1)), F.count_if("query")).first()
    shards, blocks = -(-total // SHARD_VECTORS) or 1, -(-asked // QUERY_BLOCK) or 1

    shard, block = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (shards, blocks))

    def place(query: bool, shard: Column, block: Column) -> Column:
        return F.struct(F.lit(query).alias("query"), shard.alias("shard"), block.alias("block"))

    as_candidate = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda every: place(False, shard, every))
    as_query = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda every: place(True, every, block))
    copies = F.when(F.col("query"), F.concat(as_candidate, as_query)).otherwise(as_candidate)
    # One pass deals each row out in both roles.
    dealt = usable.select("id", "vector", F.size("vector").alias("length"), F.inline(copies))

    def matches(table: pa.Table) -> pa.Table:
        query = table["query"].to_numpy()
        ids = table["id"].to_numpy()
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        rows = flat.astype(np.float64, copy=False).reshape(len(ids), -1)
        order = np.argsort(ids[~query], kind="stable")  # earlier positions win ties
        own, candidates, asking = ids[~query][order], rows[~query][order], ids[query]
        if not len(own) or not len(asking):
            place, scores = np.empty((len(asking), 0), int), np.empty((len(asking), 0))
        else:
            place, scores = search(candidates, own, rows[query], asking, k)
        found = np.isfinite(scores)
        return pa.table(
            {
                "query_id": pa.array(np.repeat(asking, found.sum(1))),
                "id": pa.array(own[place[found]] if len(own) else np.empty(0, np.int64)),
                "score": pa.array(scores[found]).cast(pa.int64() if score_type == "long" else pa.float64()),
            }
        )

    found = dealt.groupBy("shard", "block", "length").applyInArrow(
        matches, f"query_id long, id long, score {score_type}"
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def best_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """The positions of each row's ``k`` greatest scores, of equal ones the first."""
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]
