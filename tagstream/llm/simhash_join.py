"""Near-duplicate classes by SimHash fingerprints a few bits apart.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a text's
word shingles. Fingerprints link when at most two bits differ. Cut into two halves,
one half then differs by at most one bit, so links are found by equality:

* equal halves: both halves of every fingerprint are keys, which finds the pairs whose
  other half holds all the differences;
* one bit apart: the first half is a key once for each of its bits, with that bit left
  out. Fingerprints that have it set meet only those that have not.

Only distinct fingerprints are indexed, 34 rows each, and each pair found is verified on
all 64 bits. A key that very many fingerprints share would be compared in full; those
fingerprints instead meet under every choice of one or two bits left out of all 64, where
no key has more than four. So the work for a fingerprint is bounded whatever the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators.components import component_roots
from tagstream.session import new_run_dir

SEED = 42
BLOCK_BYTES = 1 << 22  # of a text cut into words at a time, so memory does not follow text size
MANY = 4096  # fingerprints sharing a key from which they are not compared pair by pair
ROWS_AT_ONCE = 256

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _word_blocks(text: str) -> Iterator[list[bytes]]:
    """The words of a text, ``A-Z`` lower-cased, a block at a time."""
    data, start = text.encode().lower(), 0
    while start < len(data):
        space = _SPACE.search(data, start + BLOCK_BYTES)
        stop = space.start() if space else len(data)
        yield data[start:stop].split()
        start = stop


def fingerprint(text: str | None, width: int = 3) -> int:
    """The SimHash of a text's runs of ``width`` words, repeats included, joined by
    spaces: a bit is set if it is set in over half of their XXH64 hashes. A text with
    fewer words is one run; one without words has fingerprint 0."""
    ones, runs, held = np.zeros(64, np.int64), 0, []
    for block in _word_blocks(text or ""):
        words = held + block
        grams = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
        ones, runs = _add_bits(grams, ones, runs)
        held = words[max(len(words) - width + 1, 0) :]
    if not runs and held:
        ones, runs = _add_bits([b" ".join(held)], ones, runs)
    return int(np.packbits(2 * ones > runs).view(">i8")[0])


def _add_bits(grams, ones: np.ndarray, runs: int) -> tuple[np.ndarray, int]:
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return ones + bits.sum(0, dtype=np.int64), runs + len(hashes)


def _fingerprint_batches(width: int) -> Callable:
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found = [fingerprint(t, width) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.int64())], ["id", "print"])

    return fingerprints


def _keys(prints: DataFrame) -> DataFrame:
    """``print, key, bit`` for distinct fingerprints: ``bit`` tells whether the bit left out
    of the key is set, and is null for a whole half."""
    high = F.shiftrightunsigned("print", 32)
    halves = [
        F.struct(F.xxhash64(F.lit(name), half).alias("key"), F.lit(None).cast("boolean").alias("bit"))
        for name, half in (("high", high), ("low", F.col("print").bitwiseAND(0xFFFFFFFF)))
    ]

    def without(place):
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), place)
        rest = high.bitwiseAND(F.bitwise_not(mask))
        return F.struct(F.xxhash64(place, rest).alias("key"), (high.bitwiseAND(mask) != 0).alias("bit"))

    one_out = F.transform(F.sequence(F.lit(0), F.lit(31)), without)
    return prints.select("print", F.inline(F.concat(F.array(*halves), one_out)))


def _apart(a: str, b: str):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_pairs(prints: DataFrame, many: int = MANY) -> DataFrame:
    """``u, v``: all pairs of the distinct fingerprints ``print`` that differ in one or two
    bits. A pair may come twice. ``many`` sets from how many fingerprints under one
    key on they are compared another way; it changes no result."""
    spark = prints.sparkSession
    folder = new_run_dir(spark, "close-fingerprints")
    _keys(prints).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    keys.groupBy("key").agg(F.count(F.lit(1)).alias("uses")).where(F.col("uses") > many).write.parquet(f"{folder}/crowded")
    crowded = spark.read.parquet(f"{folder}/crowded")
    if crowded.isEmpty():
        return _pairs_under_keys(keys)
    hot = keys.join(crowded, "key").select("print").distinct()
    return _pairs_under_keys(keys.join(crowded, "key", "left_anti")).unionByName(_pairs_by_bits(hot))


def _pairs_under_keys(keys: DataFrame) -> DataFrame:
    left = keys.where("bit is null or not bit").select("key", "bit", F.col("print").alias("u"))
    right = keys.where("bit is null or bit").select("key", F.col("print").alias("v"))
    found = left.join(right, "key").where((F.col("bit").isNotNull() | (F.col("u") < F.col("v"))) & (_apart("u", "v") <= 2))
    return found.select("u", "v")


def _pairs_by_bits(prints: DataFrame) -> DataFrame:
    """The same pairs, found by leaving out each one and each two of all 64 bits."""
    bits = [1 << i for i in range(63)] + [-(1 << 63)]
    masks = bits + [a | b for a, b in combinations(bits, 2)]
    spread = prints.select("print", F.explode(F.lit(np.array(masks, np.int64))).alias("mask"))
    spread = spread.select("print", "mask", F.col("print").bitwiseAND(F.bitwise_not("mask")).alias("rest"))
    left, right = spread.withColumnRenamed("print", "u"), spread.withColumnRenamed("print", "v")
    found = left.join(right, ["mask", "rest"]).where("u < v and (u ^ v) = mask")
    return found.select("u", "v")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """``id, print, component_id`` for every row of ``docs``.

    Rows link when their fingerprints over runs of ``width`` words differ in at most two
    bits; ``component_id`` is the least id a row reaches by links, itself included. Null
    and empty texts have fingerprint 0 and link like any other. Rows with a null id take
    part too; a component in which every id is null has a null ``component_id``. Repeated
    rows and ids give a row each. Other columns are ignored."""
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    folder = new_run_dir(spark, "simhash")
    source.mapInArrow(_fingerprint_batches(width), f"id {id_type}, print long").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    # Copies meet here first: from now on a fingerprint is one row, however many texts have it.
    classes = rows.groupBy("print").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("texts"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    roots = component_roots(close_pairs(classes.select("print"))).withColumnRenamed("node", "print")
    placed = classes.join(roots, "print", "left")
    least = placed.where("root is not null").groupBy("root").agg(F.min("least").alias("reached"))
    # A fingerprint of one text without links is its own component and needs no join.
    known = (
        placed.where("texts > 1 or root is not null")
        .join(least, "root", "left")
        .select("print", F.coalesce("reached", "least").alias("component_id"), F.lit(True).alias("shared"))
    )
    own = F.when(F.col("shared"), F.col("component_id")).otherwise(F.col("id"))
    return rows.join(known, "print", "left").select("id", "print", own.alias("component_id"))


def fingerprinted_documents(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document; fingerprints are 16
    hexadecimal digits."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")
