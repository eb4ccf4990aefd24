"""Ranked lexical search: the best texts for each item of a query set, in exact integers.

A text is a vector of impacts, one for each term: how strongly the term speaks for it. An
item's score is the product of its term counts with that vector. As in maximum inner
product search, vectors are put in order of their length and searched in buckets:

1. The longest vectors are searched first. Each item's ``k``-th best score there is a
   bound that later matches must reach.
2. By the Cauchy-Schwarz inequality a score is at most the product of both lengths, so
   each item needs only vectors from some length on; shorter buckets are never read.
3. In a bucket, an item's few heaviest terms are added up exactly and only the rest is
   bounded by lengths. Texts that may still reach the item's bound are scored in full.

Only terms of the items count, so vectors hold no others. Items are taken in blocks with a
bounded number of terms, which is all that is sent to every task.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.session import new_run_dir

# Letters and digits of ASCII, and everything beyond it.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BLOCK_TERMS = 200_000  # terms of the items searched at once
BUCKET_TEXTS = 4_096
LONGEST_SHARE = 0.02  # of all vectors, searched first for each item's bound
FOCUS_TERMS = 8
ROWS_AT_ONCE = 256
SLACK = 1 + 1e-9  # for rounding in bounds

_ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> list[str]:
    """The terms of a text in order, ``A-Z`` lower-cased; null has none."""
    return TERM.findall(text.translate(_ASCII_LOWER)) if text else []


def _vectors(shared) -> Callable:
    """Texts with terms as ``id, n`` and the places and counts of the terms in ``shared``."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                sizes, offsets, held, uses = [], [0], [], []
                for text in part.column("text").to_pylist():
                    found = terms(text)
                    counts = Counter(filter(places.__contains__, found))
                    sizes.append(len(found))
                    held.extend(map(places.__getitem__, counts))
                    uses.extend(counts.values())
                    offsets.append(len(held))
                ends = pa.array(offsets, pa.int32())
                columns = [
                    part.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(held, pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(uses, pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "uses"])

    return vectors


class Corpus:
    """What impacts and weights need to know of all texts: how many have terms, and how
    many terms they have in all."""

    def __init__(self, texts: int, words: int) -> None:
        self.texts, self.words = texts, words

    def weight(self, holding: int) -> int:
        """The weight of a term that ``holding`` texts have."""
        return math.floor(1000 * math.log((2 * self.texts + 2) / (2 * holding + 1)))

    def impact(self, uses: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The impact of a term used ``uses`` times in a text of ``n`` terms."""
        length = 75 + (25 * n * self.texts) // self.words
        return (1_000_000_000 * uses) // (1000 * uses + 12 * length)


class Items:
    """A block of the query set as sparse vectors over its own terms, numbered from 0."""

    def __init__(self, rows: list[tuple]) -> None:
        counts = [Counter(terms(text)) for _, text in rows]
        self.ids = [key for key, _ in rows]
        self.places = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
        self.terms = [np.array([self.places[t] for t in c], np.int64) for c in counts]
        self.uses = [np.array(list(c.values()), np.int64) for c in counts]
        self.lengths = [math.sqrt(float((u * u).sum())) for u in self.uses]


class _Best:
    """The ``k`` best texts found for one item, and the score that a further one must reach."""

    def __init__(self, k: int, bound: int) -> None:
        self.k, self.bound = k, bound
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        first = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[first], ids[first]
        if len(first) == self.k:
            self.bound = max(self.bound, int(self.scores[-1]))


def _search(shared, k: int) -> Callable:
    """Each item's best texts among the vectors of a task, which come longest first."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, corpus, bounds = shared.value
        best = [_Best(k, bound) for bound in bounds]
        for batch in batches:
            for start in range(0, batch.num_rows, BUCKET_TEXTS):
                _search_bucket(batch.slice(start, BUCKET_TEXTS), items, weights, corpus, best)
        found = [len(b.ids) for b in best]
        yield pa.RecordBatch.from_pydict(
            {
                "item": pa.array(np.repeat(np.arange(len(best)), found), pa.int32()),
                "id": pa.array(np.concatenate([b.ids for b in best] or [np.empty(0, np.int64)])),
                "score": pa.array(np.concatenate([b.scores for b in best] or [np.empty(0, np.int64)])),
            }
        )

    return search


def _search_bucket(part: pa.RecordBatch, items: Items, weights: np.ndarray, corpus: Corpus, best: list[_Best]) -> None:
    ids, length = part.column("id").to_numpy(), part.column("length").to_numpy()
    held = part.column("terms")
    sizes = np.diff(held.offsets.to_numpy())
    text = np.repeat(np.arange(len(ids)), sizes)
    term = held.flatten().to_numpy().astype(np.int64)
    uses = part.column("uses").flatten().to_numpy()
    impact = weights[term] * corpus.impact(uses, np.repeat(part.column("n").to_numpy(), sizes))
    greatest = np.zeros(len(weights), np.int64)
    np.maximum.at(greatest, term, impact)
    # Postings: the texts of each term, with their impacts.
    order = np.argsort(term, kind="stable")
    text, impact = text[order], impact[order]
    starts = np.searchsorted(term[order], np.arange(len(weights) + 1))

    for own, counts, size, top in zip(items.terms, items.uses, items.lengths, best, strict=True):
        if not len(own) or length.max(initial=0.0) * size * SLACK < top.bound:
            continue

        def scores(some: np.ndarray) -> np.ndarray:
            total = np.zeros(len(ids), np.int64)
            for t, c in zip(own[some], counts[some], strict=True):
                posted = slice(starts[t], starts[t + 1])
                total[text[posted]] += c * impact[posted]
            return total

        heavy = np.argsort(-(counts * greatest[own]), kind="stable")
        focus, rest = heavy[:FOCUS_TERMS], heavy[FOCUS_TERMS:]
        total = scores(focus)
        # What the other terms can add: their counts times the part of the vector that is left.
        squares = np.zeros(len(ids))
        for t in own[focus]:
            posted = slice(starts[t], starts[t + 1])
            squares[text[posted]] += impact[posted].astype(np.float64) ** 2
        left = np.sqrt(np.maximum(length**2 * SLACK - squares, 0)) * math.sqrt(float((counts[rest] ** 2).sum()))
        possible = np.flatnonzero((total + left) * SLACK >= max(top.bound, 1))
        if len(possible):
            exact = total[possible] + scores(rest)[possible]
            good = exact >= max(top.bound, 1)
            top.add(exact[good], ids[possible[good]])


def _item_blocks(items: DataFrame, id_col: str, text_col: str, block_terms: int) -> Iterator[list[tuple]]:
    """The query set in blocks of at most about ``block_terms`` terms, read one at a time."""
    sized = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    total = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // (5 * block_terms)))
    for block in range(blocks):
        own = sized.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        if rows := [tuple(r) for r in own.toLocalIterator()]:
            yield rows


def search_texts(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """``item_id, rank, id, score``: for each row of ``items`` the ``k`` texts of ``docs``
    with the highest scores above 0, equal scores by ascending id.

    A term counts for a text by its uses, damped by the text's length, and for an item by
    its uses and by how few texts have it. Null and empty texts and items match nothing;
    rows without an id are counted but never found. Repeated rows and ids are rows of
    their own; other columns are ignored."""
    kind = items.schema[item_id_col].dataType.simpleString()
    found = [docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, id long, score long")]
    for rows in _item_blocks(items, item_id_col, item_text_col, block_terms):
        best, ids = _search_block(docs, rows, k, id_col, text_col)
        names = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"item int, item_id {kind}")
        found.append(best.join(F.broadcast(names), "item").select("item_id", "rank", "id", "score"))
    return reduce(DataFrame.unionByName, found)


def _search_block(docs: DataFrame, rows: list[tuple], k: int, id_col: str, text_col: str) -> tuple[DataFrame, list]:
    """``item, rank, id, score`` with the items numbered from 0, and their ids."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "lexical")
    items = Items(rows)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    source.mapInArrow(
        _vectors(spark.sparkContext.broadcast(items.places)), "id long, n long, terms array<int>, uses array<long>"
    ).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    with_terms, words = texts.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    corpus = Corpus(with_terms, max(words or 0, 1))
    holding = texts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("texts"))
    weights = np.zeros(len(items.places), np.int64)  # one number for each term of the block
    for term, n in holding.collect():
        weights[term] = corpus.weight(n)

    shared = spark.sparkContext.broadcast((weights, corpus))
    usable = texts.where(F.col("id").isNotNull() & (F.size("terms") > 0))
    measured = usable.mapInArrow(_lengths(shared), "id long, n long, terms array<int>, uses array<long>, length double")
    measured.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length")).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")

    def best(part: DataFrame, bounds: list[int]) -> DataFrame:
        sent = spark.sparkContext.broadcast((items, weights, corpus, bounds))
        matches = part.mapInArrow(_search(sent, k), "item int, id long, score long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    cut = (vectors.approxQuantile("length", [1 - LONGEST_SHARE], 0.005) or [0.0])[0]
    best(vectors.where(F.col("length") >= cut), [0] * len(rows)).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    bounds = [0] * len(rows)
    for item, score in first.where(F.col("rank") == k).select("item", "score").collect():
        bounds[item] = score
    needed = [bound / (size * SLACK) for bound, size in zip(bounds, items.lengths, strict=True) if size]
    others = vectors.where((F.col("length") < cut) & (F.col("length") >= min(needed, default=0.0)))
    both = best(others, bounds).unionByName(first)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), items.ids


def _lengths(shared) -> Callable:
    """Adds the length of each vector, its impacts being weighted."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, corpus = shared.value
        for batch in batches:
            held = batch.column("terms")
            sizes = np.diff(held.offsets.to_numpy())
            impact = corpus.impact(batch.column("uses").flatten().to_numpy(), np.repeat(batch.column("n").to_numpy(), sizes))
            weighted = (weights[held.flatten().to_numpy()] * impact).astype(np.float64)
            squares = np.bincount(np.repeat(np.arange(len(sizes)), sizes), weighted**2, len(sizes))
            yield batch.append_column("length", pa.array(np.sqrt(squares)))

    return lengths


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """``item_id, rank, doc_id, score``: the 20 best documents for each benchmark item."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = search_texts(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
