"""Near-duplicate classes by an exact Jaccard join on word n-grams.

Two texts link when the Jaccard similarity of their sets of word n-grams reaches
a threshold. The join orders each set by how rare its n-grams are in the whole
corpus and compares only texts that share several of the first (rarest) ones:

1. Every n-gram counts into a fixed number of hashed frequency cells. The cells
   give one global rare-first order; any such order keeps the join exact.
2. Texts with equal sets collapse into one class. Each class keeps its size and
   its prefix, the rare n-grams of which linked sets must share ``SHARED``. One alone
   says little: the more texts a corpus has, the more of them any text meets by chance.
3. Classes that share so many prefix n-grams are candidates if the length and positional
   filters allow a link. Under an n-gram with few classes each pair is counted; where
   many share it, they are sorted by size and chained in one pass, which emits fewer
   edges than classes.
4. Chained classes meet in tiles of bounded size. A suffix filter drops those
   without a possible partner; each remaining pair is verified on full sets, and a
   tile returns a spanning forest of its links.
5. A group too large for one tile is dealt over tiles twice, in two ways, which
   connects nearly all that belongs together. Which classes of different parts may
   still link is told from signatures of about a bit per n-gram; only these meet again.

So each text of a large group travels about twice, however many similar texts there
are, and no link between different texts is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.shingles import mix64, shingle_sets
from tagstream.operators.components import component_roots
from tagstream.session import new_run_dir

CELL_BITS = 20  # 2^20 frequency cells: 4 MB in each task, whatever the corpus
SHARED = 4  # prefix n-grams that linked sets have in common, if they have so many at all
TILE_TEXTS = 1024  # classes of one chain compared in one task
FEW_CLASSES = 128  # sharing an n-gram: up to here pair by pair, beyond as a chain
SIGNATURE_BITS = 256  # of the shortest signature
ROWS_AT_ONCE = 256  # texts whose shingles a task holds at a time


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """``id, n_shingles, component_id`` for every row of ``docs``.

    Rows link when 100 * |a and b| >= ``percent`` * |a or b| over their sets of
    ``width``-word shingles; ``component_id`` is the least id a row reaches by
    links, itself included. Texts without words (or null) have no shingles and
    link with nothing. Rows with a null id take part like others; a component in
    which every id is null has a null ``component_id``. Repeated rows and repeated
    ids give a row each. Sets are compared as 64-bit hashes."""
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    cells = rarity_cells(source, width)
    folder = new_run_dir(spark, "near-duplicates")
    source.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        _prefixes(width, percent, cells), f"id {id_type}, text_key long, class long, n long, prefix array<long>, bits binary"
    ).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    classes = (
        rows.where("n > 0")
        .groupBy("class")
        .agg(F.min("n").alias("n"), F.min("text_key").alias("text_key"), F.first("prefix").alias("prefix"))
    )
    every = Window.partitionBy("gram").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    chained = (
        classes.select("class", "n", F.posexplode("prefix").alias("place", "gram"))
        .withColumn("sharing", F.count(F.lit(1)).over(every))
        .where("sharing > 1")
        .mapInArrow(_candidates(percent), "u long, v long, hits long, needed long")
        .groupBy("u", "v")
        .agg(F.sum("hits").alias("hits"), F.min("needed").alias("needed"))
        .where("hits >= needed")
    )
    candidates = component_roots(chained)
    links = component_roots(_verified_links(source, rows, candidates, width, percent))

    placed = rows.join(links.withColumnRenamed("node", "class"), "class", "left").select(
        "id", "n", F.coalesce("root", "class").alias("root")
    )
    least = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    return placed.join(least, "root", "left").select(
        "id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id"),
    )


def rarity_cells(source: DataFrame, width: int) -> np.ndarray:
    """For each frequency cell how many shingles of ``source`` (distinct within a text)
    fall into it. The counts are not rounded: in a large corpus every cell holds many
    single shingles, and a step would hide a passage that some texts share among them."""
    counts = source.select("text").mapInArrow(_cell_counts(width), "cell int, hits long")
    total = counts.groupBy("cell").agg(F.sum("hits").alias("hits"))
    held = total.select("cell", F.least("hits", F.lit(2**31 - 1)).cast("int").alias("hits")).toArrow()
    cells = np.zeros(1 << CELL_BITS, np.int32)
    cells[held["cell"].to_numpy()] = held["hits"].to_numpy()
    return cells


def _cell(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, few at a time. Python workers stay for later tasks, so free
    memory goes back after the last row."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)
    pa.default_memory_pool().release_unused()


def _cell_counts(width: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(1 << CELL_BITS, np.int64)
        for batch in _small_parts(batches):
            cells = _cell(np.concatenate(list(shingle_sets(batch.column("text"), width))))
            np.add.at(hits, cells, 1)
        used = np.flatnonzero(hits)
        for at in range(0, len(used), 1 << 16):
            own = used[at : at + (1 << 16)]
            yield pa.RecordBatch.from_pydict({"cell": pa.array(own.astype(np.int32)), "hits": pa.array(hits[own])})

    return count


def _overlap(total: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The least intersection of two linked sets whose sizes add up to ``total``."""
    return -(-percent * total // (100 + percent))


def _most_common(n: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The most shingles that a set of ``n`` can share with another, if one of the first
    ``SHARED`` common ones is at ``place``."""
    return np.minimum(n, n - place + SHARED - 1)


def _prefixes(width: int, percent: int, cells: np.ndarray) -> Callable:
    """Per text its class (a hash of its whole set), its size, its signature and its
    prefix: the rarest n - ceil(percent * n / 100) + ``SHARED`` shingles. Shingles of equally full
    cells stand in the order of their hashes."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_parts(batches):
            sizes, classes, offsets, held, bits = [], [], [0], [], []
            for grams in shingle_sets(batch.column("text"), width):
                n = len(grams)
                sizes.append(n)
                bits.append(_signature(grams))
                if n:
                    classes.append(int(mix64(mix64(grams).sum(keepdims=True) + np.uint64(n)).view(np.int64)[0]))
                    order = np.argsort(cells[_cell(grams)], kind="stable")
                    held.append(grams[order[: n + (-percent * n // 100) + SHARED]])
                    offsets.append(offsets[-1] + len(held[-1]))
                else:
                    classes.append(None)
                    offsets.append(offsets[-1])
            flat = np.concatenate(held).view(np.int64) if held else np.empty(0, np.int64)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"),
                    "text_key": batch.column("text_key"),
                    "class": pa.array(classes, pa.int64()),
                    "n": pa.array(sizes, pa.int64()),
                    "prefix": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat)),
                    "bits": pa.array(bits, pa.binary()),
                }
            )

    return prefixes


def _candidates(percent: int) -> Callable:
    """Edges between classes that share prefix shingles and may link, with how many of
    these they share (``hits``) and how many linked sets ``needed``. The hits of an edge
    come in parts. Rows come sorted by shingle and size.

    Two sets with one of their first ``SHARED`` common shingles at ``place`` in each have
    at most the smaller n - place in common from there on, and ``SHARED`` - 1 before. For
    a shingle of many classes only the reach of that bound is used: whoever lies within
    the reach of an earlier class joins its chain, which needs no other shingle."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("gram", "n", "place", "class", "sharing")
        tail = [np.empty(0, np.int64)] * len(columns)
        gram, reach, head = None, 0, 0
        for batch in batches:
            rows = [batch.column(c).to_numpy().astype(np.int64) for c in columns]
            many = rows[-1] > FEW_CLASSES
            edges = [np.empty((3, 0), np.int64)]
            if many.any():
                grams, n, place, own, _ = (x[many] for x in rows)
                far = ((100 + percent) * _most_common(n, place) // percent - n).clip(0)
                run = np.cumsum(np.concatenate(([grams[0] != gram], grams[1:] != grams[:-1])))
                # The furthest reach so far within a run: later runs lie a whole span higher.
                span = max(int(far.max()), reach) + 1
                furthest = np.maximum.accumulate(np.concatenate(([reach], far + run * span)))
                apart = n > furthest[:-1] - run * span
                heads = np.maximum.accumulate(np.where(apart, np.arange(len(n)), -1))
                first = np.where(heads >= 0, own[heads], head)
                edges.append(np.stack([own, first, np.zeros_like(own)])[:, ~apart])
                gram, reach, head = grams[-1], int(furthest[-1] - run[-1] * span), first[-1]

            few = [np.concatenate([old, x[~many]]) for old, x in zip(tail, rows, strict=True)]
            grams, n, place, own, _ = few
            known = len(tail[0])
            for ahead in range(1, min(FEW_CLASSES, len(n))):
                i = np.arange(max(known - ahead, 0), len(n) - ahead)
                i = i[grams[i] == grams[i + ahead]]
                if not len(i) and ahead > 1 and known == 0:
                    break
                j = i + ahead
                common = np.minimum(_most_common(n[i], place[i]), _most_common(n[j], place[j]))
                least = _overlap(n[i] + n[j], percent)
                pairs = np.stack([np.minimum(own[i], own[j]), np.maximum(own[i], own[j]), np.minimum(least, SHARED)])
                edges.append(pairs[:, common >= least])
            tail = [x[-FEW_CLASSES:] for x in few]
            (u, v, needed), hits = np.unique(np.concatenate(edges, 1), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (u, v, hits, needed)], ["u", "v", "hits", "needed"])

    return candidates


def _verified_links(
    source: DataFrame, rows: DataFrame, candidates: DataFrame, width: int, percent: int
) -> DataFrame:
    """Edges ``u, v`` between classes whose sets reach the threshold, enough to
    connect all that are linked."""
    spark = source.sparkSession
    texts = source.withColumn("text_key", F.xxhash64("text"))
    groups = _in_blocks(candidates.withColumnRenamed("node", "class"), TILE_TEXTS)
    # Two independent deals: each tile of the second holds texts of every tile of the first.
    deals = F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    block = F.pmod(F.xxhash64("class", "deal"), "blocks") + F.col("deal") * F.col("blocks")
    dealt = _joined_by_text(texts, rows, groups).withColumn("deal", F.explode(deals)).withColumn("block", block)
    tiles = dealt.select("root", F.col("block").alias("a"), F.col("block").alias("b"), "block", "class", "text")
    folder = new_run_dir(spark, "near-duplicates")
    _compared(tiles, _tile_links(width, percent)).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    large = groups.where("blocks > 1").select("class", "root")
    if large.isEmpty():
        return links
    parts = component_roots(links).select(F.col("node").alias("class"), F.col("root").alias("part"))
    large = large.join(parts, "class", "left").withColumn("part", F.coalesce("part", "class"))
    signed = _joined_by_text(rows.select("text_key", "n", "bits"), rows, _in_blocks(large, TILE_TEXTS // 2))
    possible = component_roots(_compared(_block_pairs(signed, "part", "n", "bits"), _possible_links(percent)))
    left = _in_blocks(possible.withColumnRenamed("node", "class"), TILE_TEXTS // 2)
    tiles = _block_pairs(_joined_by_text(texts, rows, left), "text")
    return links.unionByName(_compared(tiles, _tile_links(width, percent)))


def _in_blocks(members: DataFrame, size: int) -> DataFrame:
    """``members`` with the number of blocks of ``size`` classes that their group fills."""
    return members.join(members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks")), "root")


def _joined_by_text(table: DataFrame, rows: DataFrame, groups: DataFrame) -> DataFrame:
    """For each class of ``groups`` the row of ``table`` that belongs to one of its texts."""
    wanted = rows.where("n > 0").groupBy("class").agg(F.min("text_key").alias("text_key")).join(groups, "class")
    return possibly_in(table, wanted).join(wanted, "text_key").dropDuplicates(["text_key"])


def _block_pairs(members: DataFrame, *columns: str) -> DataFrame:
    """Tiles in which every two blocks of a group meet."""
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = members.withColumn("block", F.pmod(F.xxhash64("class"), "blocks")).withColumn("other", other)
    ends = F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")
    return placed.select("root", *ends, "block", "class", *columns)


def _compared(tiles: DataFrame, compare: Callable) -> DataFrame:
    return tiles.groupBy("root", "a", "b").applyInArrow(compare, "u long, v long")


def possibly_in(rows: DataFrame, wanted: DataFrame, how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose ``text_key`` falls into the same of 2^22 cells as one of
    ``wanted``, or with ``left_anti`` the others. Keeps most texts out of the shuffle
    of an exact join; the cells are few enough to send everywhere, whatever the corpus."""
    cell = F.pmod("text_key", F.lit(1 << 22))
    cells = wanted.select(cell.alias("cell")).distinct()
    return rows.withColumn("cell", cell).join(F.broadcast(cells), "cell", how).drop("cell")


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets have in common."""
    flat = np.concatenate(sets)
    _, column, uses = np.unique(flat, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = uses[column] > 1  # a shingle of one set only is in no intersection
    row, column = row[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[row[part], column[part] - start] = 1
        shared += held @ held.T
    return shared.astype(np.int64)


def _signature(grams: np.ndarray) -> bytes:
    """Parity bits of a set, at least one for each shingle. Every shingle flips one, so
    two sets differ in at least as many shingles as their signatures differ in bits."""
    size = max(SIGNATURE_BITS, 1 << len(grams).bit_length())
    flips = np.bincount((grams & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((flips & 1).astype(np.uint8)).tobytes()


def _bits_apart(signatures: list[bytes]) -> np.ndarray:
    """In how many bits each two signatures differ, the longer ones folded to the
    length of the shortest."""
    size = min(map(len, signatures))
    folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint8).reshape(-1, size)) for s in signatures])
    apart = np.zeros((len(folded), len(folded)), np.float32)
    for start in range(0, size, 256):
        bits = np.unpackbits(folded[:, start : start + 256], axis=1).astype(np.float32)
        ones = bits.sum(1)
        apart += ones[:, None] + ones[None, :] - 2 * (bits @ bits.T)
    return apart


def _asked_pairs(table: pa.Table) -> np.ndarray:
    """The pairs, each once, that a tile compares. A pair within a block belongs to
    that block's own tile."""
    block = table["block"].to_numpy()
    if table["a"][0].as_py() == table["b"][0].as_py():
        return np.triu(np.ones((len(block), len(block)), bool), 1)
    return np.triu(block[:, None] != block[None, :])


def _forest(own: np.ndarray, linked: np.ndarray) -> pa.Table:
    """Edges that connect what the symmetric matrix ``linked`` connects."""
    label = np.arange(len(own))
    while len(own):  # the least label among linked sets, until nothing changes
        better = np.minimum(label, np.where(linked, label[None, :], len(label)).min(1))
        better = better[better]
        if (better == label).all():
            break
        label = better
    joined = label != np.arange(len(label))
    return pa.table({"u": pa.array(own[joined], pa.int64()), "v": pa.array(own[label[joined]], pa.int64())})


def _possible_links(percent: int) -> Callable:
    """Connects classes of different parts whose sizes and signatures allow a link."""

    def possible_links(table: pa.Table) -> pa.Table:
        part, n = table["part"].to_numpy(), table["n"].to_numpy()
        signatures = table["bits"].to_pylist()
        least = _overlap(n[:, None] + n[None, :], percent)
        asked = _asked_pairs(table) & (part[:, None] != part[None, :])
        asked &= np.minimum(n[:, None], n[None, :]) >= least
        length = np.array([len(s) for s in signatures])
        shorter = np.minimum(length[:, None], length[None, :])
        for size in np.unique(length):
            pairs = asked & (shorter == size)
            at = np.flatnonzero(pairs.any(0) | pairs.any(1))
            if len(at):
                pick = np.ix_(at, at)
                differ = (n[:, None] + n[None, :] - 2 * least)[pick]
                asked[pick] &= ~pairs[pick] | (_bits_apart([signatures[i] for i in at]) <= differ)
        return _forest(table["class"].to_numpy(), asked | asked.T)

    return possible_links


def _tile_links(width: int, percent: int) -> Callable:
    def tile_links(table: pa.Table) -> pa.Table:
        own = table["class"].to_numpy()
        sets = list(shingle_sets(table["text"].combine_chunks(), width))
        n = np.array([len(s) for s in sets])
        asked = _asked_pairs(table)
        least = _overlap(n[:, None] + n[None, :], percent)
        # Suffix filter: shingles flip one of a few parity bits; sets differ in at
        # least as many shingles as their signatures differ in bits.
        bits = np.stack([np.bincount(s & np.uint64(SIGNATURE_BITS - 1), minlength=SIGNATURE_BITS) & 1 for s in sets])
        ones = bits.sum(1)
        apart = ones[:, None] + ones[None, :] - 2 * (bits.astype(np.float32) @ bits.T.astype(np.float32))
        asked &= (np.minimum(n[:, None], n[None, :]) >= least) & (apart <= n[:, None] + n[None, :] - 2 * least)
        asked |= asked.T
        possible = np.flatnonzero(asked.any(1))
        if not len(possible):
            return _forest(own[:0], asked[:0, :0])
        pick = np.ix_(possible, possible)
        linked = asked[pick] & (_shared_counts([sets[i] for i in possible]) >= least[pick])
        return _forest(own[possible], linked)

    return tile_links


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document: four-word shingles,
    linked from a similarity of 0.85."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = near_duplicates(docs, width=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text`` and any other columns) without near
    duplicates: of each component the document with the least id stays, a null id
    counting as greatest and equal ids being ordered by a hash of their text. Texts
    without words all stay. Of rows equal in id and text one stays."""
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_key"))
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    keyed = docs.select(key.alias("key"), F.xxhash64("text").alias("text_key"), whole)
    found = near_duplicates(keyed.select("key", "row.text"), "key", "text", width, percent).where("n_shingles > 0")
    stays = F.first(F.col("id") == F.col("component_id"))
    judged = found.groupBy("id").agg(F.count(F.lit(1)).alias("copies"), stays.alias("stays"))
    # Most rows are the only one of their key and stay; only the others are joined.
    judged = judged.where("copies > 1 or not stays").select(F.col("id").alias("key"), "id.text_key", "stays")
    folder = new_run_dir(docs.sparkSession, "near-duplicates")
    judged.write.parquet(f"{folder}/judged")
    judged = docs.sparkSession.read.parquet(f"{folder}/judged")
    same = F.expr("r.key.no_id = j.key.no_id AND r.key.doc_id <=> j.key.doc_id AND r.text_key = j.text_key")
    checked = possibly_in(keyed, judged).alias("r").join(judged.alias("j"), same, "left").select("r.key", "row", "stays")
    alone = checked.where("stays is null").select("row.*")
    one_of_equal = checked.where("stays").groupBy("key").agg(F.first("row").alias("row")).select("row.*")
    return possibly_in(keyed, judged, "left_anti").select("row.*").unionByName(alone).unionByName(one_of_equal)
