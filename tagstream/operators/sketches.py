"""Approximate aggregates: bounded memory per group, one pass over the data.

Spark's distinct-count, quantile and frequent-items sketches are built on each
partition before the shuffle, so a hot tag or hour costs one small sketch per
partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions import hour_start
from tagstream.operators.hashtags import occurrences


def approx_distinct_users_per_tag(posts: DataFrame, log2_registers: int = 11) -> DataFrame:
    """``tag, users_estimate``: estimated distinct authors per tag, at least 1.

    A sketch starts as a short list of hashes and only grows to its registers for tags
    with many authors. The default of 2048 registers has a relative standard deviation
    under 3%, which keeps a 15% error more than five of them away."""
    occ = occurrences(posts, ("username",))
    sketch = F.hll_sketch_agg("username", F.lit(log2_registers))
    est = occ.groupBy("tag").agg(F.hll_sketch_estimate(sketch).alias("e"))
    return est.select("tag", F.greatest(F.col("e"), F.lit(1)).cast("long").alias("users_estimate"))


def approx_distinct_tags_per_hour(posts: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``hour_start, tags_estimate``: estimated distinct tags per UTC hour of
    creation. ``posts`` must carry ``created_ts``."""
    occ = occurrences(posts.withColumn("hour_start", hour_start(F.col("created_ts"))), ("hour_start",))
    return occ.groupBy("hour_start").agg(
        F.approx_count_distinct("tag", rsd).cast("long").alias("tags_estimate")
    )


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def _merge_group() -> Column:
    """Groups of partitions whose sketches merge first, so that the last merge takes 64
    sketches however many partitions there are."""
    return F.pmod(F.spark_partition_id(), F.lit(64)).alias("merge_group")


def approx_quantiles(values: DataFrame, column: str, qs=QUANTILES, k: int = 32_768) -> DataFrame:
    """``q, value``: one row per quantile; each value is one of the input values. ``k``
    sizes the KLL sketch: the default puts the rank within 0.02% of the row count with
    99% confidence. Without values there are no rows."""
    size = F.lit(k)
    sketches = values.groupBy(_merge_group()).agg(
        F.kll_sketch_agg_double(F.col(column).cast("double"), size).alias("sketch")
    )
    merged = sketches.agg(F.kll_merge_agg_double("sketch", size).alias("sketch"))
    some = merged.where(F.kll_sketch_get_n_double("sketch") > 0)
    at = [
        F.struct(F.lit(q).alias("q"), F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias("value")) for q in qs
    ]
    return some.select(F.inline(F.array(*at)))


def heavy_hitter_tags(posts: DataFrame, phi: float = 0.001, epsilon: float = 0.0001) -> DataFrame:
    """``tag, count_estimate`` for every tag making up at least ``phi`` of all
    occurrences, in one pass. Estimates are at most ``epsilon`` of all occurrences above
    the count, so a tag below ``phi - epsilon`` never appears. Without tags there are no rows."""
    tracked = math.ceil(4 / epsilon)  # a frequent-items sketch of this size errs by under 3 / tracked
    most = math.ceil(2 / phi)
    sketches = occurrences(posts).groupBy(_merge_group()).agg(
        F.expr(f"approx_top_k_accumulate(tag, {tracked})").alias("sketch"), F.count("tag").alias("n")
    )
    # Grouped by a constant: without sketches there is then no group, which the function could not combine.
    merged = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("n"))
    top = merged.select("n", F.explode(F.expr(f"approx_top_k_estimate(sketch, {most})")).alias("top"))
    return top.where(F.col("top.count") >= F.lit(phi) * F.col("n")).select(
        F.col("top.item").alias("tag"), F.col("top.count").alias("count_estimate")
    )
