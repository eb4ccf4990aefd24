"""Byte-level BPE: whole texts to token ids, and ids back to bytes.

A rank file lists the vocabulary: one token a line, base64 and rank. Texts are
split into pre-tokens by a pattern. A pre-token that is itself in the vocabulary
is one lookup in a minimal perfect hash; others merge their bytes, always the
adjacent pair of lowest rank first: long ones with a heap over linked bytes, all short
ones of a batch together, one merge of each at a time.

Both directions run inside Arrow batches without a shuffle. Each task remembers the
words it has encoded, up to a fixed number. Python workers go on to other tasks, also of
other jobs, so only the words met first, mostly frequent ones, stay with them.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.llm.carried import Carried
from tagstream.llm.perfect_hash import PerfectHash

# The public split pattern of this family of rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

REMEMBERED_WORDS = 150_000
KEPT_WORDS = 50_000  # between tasks, and when there are too many
ROWS_AT_ONCE = 256
SHORT_PIECE = 64  # bytes up to which pre-tokens merge together
PIECES_AT_ONCE = 4096

# A space before a character that is not white space always begins a pre-token.
_ODD_SPACE = re.compile(r" (?=\s|\Z)")
_WORD_START = re.compile(r"(?= \S)")
_PLAIN_WORD = re.compile(r" ?[A-Za-z]+").fullmatch  # always one pre-token


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in order of rank. Ranks must run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class PairRanks:
    """Which two tokens make another when joined, looked up and merged in bulk. Needs
    every single byte in the vocabulary."""

    def __init__(self, tokens: list[bytes], ranks: dict[bytes, int]) -> None:
        self.none = len(tokens)  # no token: the ends of a piece, and parts merged into their left
        pairs = {}
        for whole, token in enumerate(tokens):
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * (self.none + 1) + right] = whole
        self.keys = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.wholes = np.array([*(pairs[k] for k in sorted(pairs)), self.none], np.int32)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        every = np.arange(1 << 16)
        self.of_bytes = self.joined(self.of_byte[every >> 8], self.of_byte[every & 255])

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each two tokens make, or ``none``."""
        keys = left.astype(np.int64) * (self.none + 1) + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.wholes[at], np.int32(self.none))

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as the bytes of 32-bit integers."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths.max()) + 2  # a column before and at least one after each piece
        held = np.arange(width) < lengths[:, None] + 1
        held[:, 0] = False
        data = np.zeros(held.shape, np.int32)
        data[held] = np.frombuffer(b"".join(pieces), np.uint8)
        ids = np.where(held, self.of_byte[data], np.int32(self.none))
        # The token that each part makes with the next one.
        made = np.full(held.shape, self.none, np.int32)
        both = held[:, :-1] & held[:, 1:]
        made[:, :-1][both] = self.of_bytes[(data[:, :-1] << 8 | data[:, 1:])[both]]
        after = np.arange(1, ids.size + 1)
        before = np.arange(-1, ids.size - 1)
        flat_ids, flat_made = ids.reshape(-1), made.reshape(-1)
        rows = np.arange(len(pieces))
        while True:
            left = rows * width + made[rows].argmin(1)  # of equal pairs the left one
            whole = flat_made[left]
            more = whole < self.none
            rows, left, whole = rows[more], left[more], whole[more]
            if not len(rows):
                break
            right = after[left]
            end, start = after[right], before[left]
            flat_ids[left], flat_ids[right], flat_made[right] = whole, self.none, self.none
            after[left], before[end] = end, left
            new = self.joined(np.concatenate([whole, flat_ids[start]]), np.concatenate([flat_ids[end], whole]))
            flat_made[left], flat_made[start] = new[: len(rows)], new[len(rows) :]
        kept = ids < self.none
        ends = (4 * np.cumsum(kept.sum(1))).tolist()
        joined = ids[kept].tobytes()
        return [joined[i:j] for i, j in itertools.pairwise([0, *ends])]


class ByteBpe:
    """Encodes words with one vocabulary."""

    def __init__(self, tokens: list[bytes], known: PerfectHash) -> None:
        self.ranks = {t: i for i, t in enumerate(tokens)}
        self.known = known
        self.pairs = PairRanks(tokens, self.ranks) if all(bytes([b]) in self.ranks for b in range(256)) else None
        self.split = regex.compile(PATTERN).findall
        self.whole = [np.int32(i).tobytes() for i in range(len(tokens))]
        # Ids are kept as the bytes of 32-bit integers, which take a quarter of the memory.
        self.words: dict[str, bytes] = {}
        self.merged: dict[bytes, bytes] = {}

    def merge(self, piece: bytes) -> bytes:
        """Token ids of a pre-token by merging its bytes. Of equal pairs the left one merges first."""
        rank = self.ranks.get
        n = len(piece)
        ends = list(range(1, n + 1))  # where the part that starts here ends; 0: merged into its left
        before = list(range(-1, n))
        # A pair is one number: its rank, then its left end, then its right end.
        bits = n.bit_length()
        low = (1 << bits) - 1
        heap = [r << 2 * bits | i << bits | i + 2 for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            pair = heapq.heappop(heap)
            left, end = pair >> bits & low, pair & low
            middle = ends[left]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two parts has changed
            ends[left], ends[middle] = end, 0
            before[end] = left
            if end < n and (r := rank(piece[left : ends[end]])) is not None:
                heapq.heappush(heap, r << 2 * bits | left << bits | ends[end])
            if left and (r := rank(piece[before[left] : end])) is not None:
                heapq.heappush(heap, r << 2 * bits | before[left] << bits | end)
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[piece[at : ends[at]]])
            at = ends[at]
        return np.array(ids, np.int32).tobytes()

    def merge_all(self, pieces: set[bytes]) -> None:
        """Merge pre-tokens not seen before and remember them."""
        short = sorted((p for p in pieces if len(p) <= SHORT_PIECE), key=len) if self.pairs else []
        for start in range(0, len(short), PIECES_AT_ONCE):
            part = short[start : start + PIECES_AT_ONCE]
            self.merged.update(zip(part, self.pairs.merge(part), strict=True))
        for piece in pieces.difference(short):
            self.merged[piece] = self.merge(piece)

    def learn(self, words: list[str]) -> None:
        """Encode words not seen before and remember them."""
        pieces = [[w] if _PLAIN_WORD(w) else self.split(w) for w in words]
        flat = [p.encode() for p in itertools.chain.from_iterable(pieces)]
        found = self.known.find(flat)
        self.merge_all({p for i, p in zip(found, flat, strict=True) if i < 0}.difference(self.merged))
        coded = [self.whole[i] if i >= 0 else self.merged[p] for i, p in zip(found, flat, strict=True)]
        at = 0
        for word, own in zip(words, pieces, strict=True):
            end = at + len(own)
            self.words[word] = coded[at] if end == at + 1 else b"".join(coded[at:end])
            at = end

    def unseen(self, cut: list[list[str]]) -> list[str]:
        """The words not remembered, each once and in order."""
        return list(dict.fromkeys(itertools.filterfalse(self.words.__contains__, itertools.chain.from_iterable(cut))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and the offsets of each text in them."""
        cut = [_WORD_START.split(t) if _ODD_SPACE.search(t) else _words(t) for t in texts]
        fresh = self.unseen(cut)
        if len(self.words) + len(fresh) > REMEMBERED_WORDS:
            self.forget()
            fresh = self.unseen(cut)
        self.learn(fresh)
        ids = [b"".join(map(self.words.__getitem__, words)) for words in cut]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return np.frombuffer(b"".join(ids), np.int32), offsets

    def forget(self) -> None:
        """Keep only the words met first."""
        self.words = dict(itertools.islice(self.words.items(), KEPT_WORDS))
        self.merged = {}


def _words(text: str) -> list[str]:
    first, *rest = text.split(" ")
    return [first, *[" " + w for w in rest]]


_loaded: dict[int, ByteBpe] = {}


def _encode_batches(vocabulary) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary.key not in _loaded:
            _loaded.clear()
            _loaded[vocabulary.key] = ByteBpe(*vocabulary.shared.value)
        bpe = _loaded[vocabulary.key]
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                    part = batch.slice(start, ROWS_AT_ONCE)
                    ids, offsets = bpe.encode(part.column("text").fill_null("").to_pylist())
                    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                    yield pa.RecordBatch.from_arrays([part.column("row"), lists], ["row", "ids"])
        finally:
            bpe.forget()
            pa.default_memory_pool().release_unused()

    return encode


class Vocabulary:
    """The tokens of a rank file, sent to each executor once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.tokens = read_ranks(path)
        self.shared = spark.sparkContext.broadcast((self.tokens, PerfectHash(self.tokens)))
        self.key = hash(tuple(self.tokens))

    def __getstate__(self) -> dict:
        return {"shared": self.shared, "key": self.key}


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with its texts replaced by ``ids_col``, the token ids of the whole
    text. Null and empty texts have an empty list. All other columns stay, but for one
    named like the new column; special tokens in a text are ordinary text."""
    carried = Carried(docs, {text_col, ids_col})
    source = docs.select(carried.row(), F.col(text_col).alias("text"))
    schema = T.StructType([source.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    coded = source.mapInArrow(_encode_batches(vocabulary), schema)
    return coded.select(*carried.columns(), F.col("ids").alias(ids_col))


def decode_ids(docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with ``bytes_col``, the bytes that the token ids stand for. A null
    list gives no bytes; an id outside the vocabulary is an error."""
    carried = Carried(docs, {ids_col, bytes_col})  # the ids travel beside the others, and only once
    source = docs.select(carried.row(), F.col(ids_col).alias("ids"))
    schema = T.StructType([*source.schema, T.StructField("decoded", T.BinaryType())])
    kept = {ids_col: F.col("ids").alias(ids_col)} | dict(zip(carried.names, carried.columns(), strict=True))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary.shared.value[0]
        held = np.frombuffer(b"".join(tokens), np.uint8)
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                lists = part.column("ids")
                ids = lists.flatten().to_numpy()
                ends = np.concatenate([[0], np.cumsum(sizes[ids])])
                places = np.arange(ends[-1]) + np.repeat(starts[ids] - ends[:-1], sizes[ids])
                rows = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())])
                offsets = pa.array(ends[rows], pa.int64()).buffers()[1]
                joined = pa.Array.from_buffers(
                    pa.large_binary(), part.num_rows, [None, offsets, pa.py_buffer(held[places])]
                ).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("row"), lists, joined], ["row", "ids", "decoded"])

    others = [kept[c] for c in docs.columns if c != bytes_col and c in kept]
    return source.mapInArrow(decode, schema).select(*others, F.col("decoded").alias(bytes_col))


def encoded_document_digests(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document: how many
    tokens it has, a digest of its ids in decimal joined by spaces, and a digest
    of the bytes they decode to. The rank file is by default ``byte_bpe_50k.tiktoken`` in
    the folder that TOKENIZER_DIR names."""
    vocabulary = Vocabulary(spark, rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    both = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
