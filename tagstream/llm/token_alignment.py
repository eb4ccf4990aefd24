"""Alignment of two tokenizers: which tokens of one cover which tokens of the other.

Both tokenizers cut the same bytes, a space and the text. Their token streams are matched
by byte offset with as-of merges, a batch of documents at a time: each token start finds
the token of the other side that covers it. Both directions together give every overlap.
Where a token of each side ends at the same byte, a group ends, and those two are linked.

Long texts are aligned in parts that begin at a space between two words, where both sides
have a boundary anyway, so memory does not follow text size.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tagstream.llm.byte_bpe import PATTERN
from tagstream.llm.carried import Carried
from tagstream.session import new_run_dir

PART_CHARS = 1 << 19  # of text aligned at once
ROWS_AT_ONCE = 256

# Both tokenizers have a boundary before a single space between two other characters.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_LINKS = "array<struct<a: int, b: int, uses: long>>"


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, and the others in
    ascending order as the characters from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _byte_encoder(contents: str, vocabulary: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Encodes with a byte-level BPE file. Where ids follow the order of merges, as they do
    in the common files, they serve as ranks for a much faster encoder."""
    model = json.loads(contents)["model"]
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    if all(model["vocab"][name] == 256 + i for i, name in enumerate(merged)):
        ranks = {token: i for token, i in vocabulary.items() if i < 256 + len(merged)}
        return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    tokenizer = Tokenizer.from_str(contents)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


class Tokenizers:
    """A byte-level BPE vocabulary (a) and a piece vocabulary (b), from the contents of their files."""

    def __init__(self, byte_bpe: str, pieces: bytes) -> None:
        names = Tokenizer.from_str(byte_bpe).get_vocab()
        byte = _byte_of_char()
        spelt = {bytes(map(byte.__getitem__, name)): i for name, i in names.items() if byte.keys() >= set(name)}
        self.encode_a = _byte_encoder(byte_bpe, spelt)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(names.values()) + 1)
        for token, i in spelt.items():
            self.a_bytes[i] = token
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.GetPieceSize())]
        self.sizes = tuple(np.fromiter(map(len, t), np.int64, len(t)) for t in (self.a_bytes, self.b_bytes))
        # Ids in decimal, after a place for the separator.
        texts = [f" {i}".encode() for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.digits = np.array([list(t.ljust(len(texts[-1]))) for t in texts], np.uint8)
        self.digit_counts = np.fromiter(map(len, texts), np.int64, len(texts))

    def _piece_bytes(self, piece: int) -> bytes:
        name = self.b.IdToPiece(piece)
        return bytes([int(name[3:5], 16)]) if self.b.IsByte(piece) else name.replace("▁", " ").encode()

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of both sides for a space and the text, or None if they spell anything else."""
        a, b = self.encode_a(" " + text), self.b.encode(text)
        spelt = b" " + text.encode()
        if spelt == b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)):
            return np.array(a, np.int64), np.array(b, np.int64)
        return None


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of tokens that share bytes, as places in ``a`` and ``b``.

    Both have ``doc``, ``start`` and ``place``, with starts ascending over all documents."""
    left = pd.merge_asof(a, b, on="start", by="doc", suffixes=("_a", "_b"))
    right = pd.merge_asof(b, a, on="start", by="doc", suffixes=("_b", "_a"))
    # Tokens with the same start find each other from both sides.
    right = right[a["start"].to_numpy()[right["place_a"]] != right["start"]]
    return pd.concat([left, right], ignore_index=True)[["place_a", "place_b"]]


def _align(parts: list[tuple[np.ndarray, np.ndarray]], own: Tokenizers) -> Iterator[tuple]:
    """For each part its groups as text, their number, and its links as ids and uses."""
    sides = []
    for side in (0, 1):
        ids = np.concatenate([p[side] for p in parts])
        ends = np.cumsum(own.sizes[side][ids])
        doc = np.repeat(np.arange(len(parts)), [len(p[side]) for p in parts])
        frame = pd.DataFrame({"doc": doc, "start": ends - own.sizes[side][ids], "place": np.arange(len(ids))})
        sides.append((ids, ends, doc, frame))
    (a, a_ends, a_doc, a_frame), (b, b_ends, b_doc, b_frame) = sides
    shared = overlaps(a_frame, b_frame)
    at_a, at_b = shared["place_a"].to_numpy(), shared["place_b"].to_numpy()
    linked = a_ends[at_a] == b_ends[at_b]
    at_a, at_b = at_a[linked], at_b[linked]

    # A group ends with a linked token of each side; a part's last tokens always end together.
    a_first, b_first = (np.concatenate([[0], np.sort(at) + 1]) for at in (at_a, at_b))
    every = np.arange(len(at_a))
    a_group, b_group = np.repeat(every, np.diff(a_first)), np.repeat(every, np.diff(b_first))
    # A group's tokens of side a come first, then those of side b.
    a_place = np.arange(len(a)) + b_first[a_group]
    b_place = np.arange(len(b)) + a_first[b_group + 1]
    ids = np.empty(len(a) + len(b), np.int64)
    marks = np.full(len(ids), ord(","), np.uint8)
    ids[a_place], ids[b_place] = a, b
    marks[a_place[a_first[:-1]]] = ord(";")
    marks[b_place[b_first[:-1]]] = ord("|")
    lengths = own.digit_counts[ids]
    table = own.digits[ids]
    table[:, 0] = marks
    text = table[np.arange(table.shape[1]) < lengths[:, None]].tobytes().decode()
    ends = np.concatenate([[0], np.cumsum(lengths)])
    cuts = ends[np.searchsorted(a_doc, np.arange(len(parts) + 1)) + np.searchsorted(b_doc, np.arange(len(parts) + 1))]

    pairs = (a_doc[at_a] * len(own.a_bytes) + a[at_a]) * len(own.b_bytes) + b[at_b]
    pairs, uses = np.unique(pairs, return_counts=True)
    rest, pair_b = np.divmod(pairs, len(own.b_bytes))
    pair_doc, pair_a = np.divmod(rest, len(own.a_bytes))
    edges = np.searchsorted(pair_doc, np.arange(len(parts) + 1))
    groups = np.bincount(a_doc[at_a], minlength=len(parts))
    for i in range(len(parts)):
        links = slice(edges[i], edges[i + 1])
        yield text[cuts[i] + 1 : cuts[i + 1]], int(groups[i]), pair_a[links], pair_b[links], uses[links]


def _parts(text: str) -> Iterator[str]:
    """A text in parts of about ``PART_CHARS``, without the spaces between them."""
    start = 0
    while cut := _CUT.search(text, start + PART_CHARS):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


class _Aligned:
    """What a document's parts add up to."""

    def __init__(self) -> None:
        self.counts = np.zeros(3, np.int64)
        self.groups: list[str] = []
        self.links: list[np.ndarray] = []

    def add(self, tokens: tuple, text: str, groups: int, *links: np.ndarray) -> None:
        self.counts += [len(tokens[0]), len(tokens[1]), groups]
        self.groups.append(text)
        self.links.append(np.stack(links))

    def summed_links(self) -> np.ndarray:
        """Ids of both sides and uses, each pair once."""
        if len(self.links) < 2:
            return self.links[0] if self.links else np.empty((3, 0), np.int64)
        a, b, uses = np.concatenate(self.links, 1)
        pairs, place = np.unique(np.stack([a, b]), axis=1, return_inverse=True)
        return np.vstack([pairs, np.bincount(place, uses).astype(np.int64)])


def _align_texts(texts: list[str | None], own: Tokenizers) -> list[_Aligned]:
    done = [_Aligned() for _ in texts]
    held, chars = [], 0

    def flush() -> None:
        for (row, tokens), found in zip(held, _align([t for _, t in held], own) if held else (), strict=True):
            done[row].add(tokens, *found)

    for row, text in enumerate(texts):
        for part in _parts(text) if text else ():
            tokens = own.tokens(part)
            if tokens is None:  # the text is spelt otherwise: it has no tokens at all
                done[row] = _Aligned()
                held = [h for h in held if h[0] != row]
                break
            held.append((row, tokens))
            chars += len(part)
            if chars >= PART_CHARS:
                flush()
                held, chars = [], 0
    flush()
    return done


_loaded: dict[int, Tokenizers] = {}


def _align_batches(shared, key: int) -> Callable:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = Tokenizers(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                done = _align_texts(part.column("text").to_pylist(), _loaded[key])
                counts = np.array([d.counts for d in done]).T
                links = [d.summed_links() for d in done]
                offsets = pa.array(np.concatenate([[0], np.cumsum([x.shape[1] for x in links])]), pa.int32())
                a, b, uses = np.concatenate(links, 1)
                pairs = pa.StructArray.from_arrays(
                    [pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(uses)], ["a", "b", "uses"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row"),
                        *map(pa.array, counts),
                        pa.array([";".join(d.groups) for d in done]),
                        pa.ListArray.from_arrays(offsets, pairs),
                    ],
                    ["row", "n_a", "n_b", "n_groups", "groups", "links"],
                )

    return align


def align_tokens(docs: DataFrame, byte_bpe_file: str, piece_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with its texts replaced by their alignment: ``n_a``, ``n_b`` and
    ``n_groups`` count tokens and groups; ``groups`` lists them as ``a1,a2|b1;a3|b2,b3``;
    ``links`` has the ids of tokens that end together, each pair with its uses.

    Null and empty texts have no tokens, nor has a text that the two sides don't both
    spell byte by byte. Other columns stay; one named like a new column is replaced."""
    with open(byte_bpe_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        files = a.read(), b.read()
    shared = docs.sparkSession.sparkContext.broadcast(files)
    added = T.StructType.fromDDL(f"n_a long, n_b long, n_groups long, groups string, links {_LINKS}")
    carried = Carried(docs, {text_col, *added.names})
    source = docs.select(carried.row(), F.col(text_col).alias("text"))
    schema = T.StructType([source.schema["row"], *added.fields])
    aligned = source.mapInArrow(_align_batches(shared, hash(files)), schema)
    return aligned.select(*carried.columns(), *added.names)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, uses``: how often each two ids end together over all documents.

    Of two tokens that end together one is the end of the other, so there are no more
    pairs than the vocabularies have bytes, however large the corpus."""
    return aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("uses").alias("uses"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` (links whose count is the highest of their
    ``b`` id, ties included) and ``count_sum`` (the counts of all links added up) instead of
    ``links``. ``counts`` comes from :func:`link_counts`."""
    table = counts.toPandas()  # bounded by the vocabularies
    code = table["a"].to_numpy(np.int64) << 32 | table["b"].to_numpy(np.int64)
    best = table["uses"] == table.groupby("b")["uses"].transform("max")
    order = np.argsort(code)
    shared = aligned.sparkSession.sparkContext.broadcast(
        (code[order], table["uses"].to_numpy(np.int64)[order], best.to_numpy(bool)[order])
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, totals, bests = shared.value
        for batch in batches:
            links = batch.column("links")
            a, b, uses = (c.to_numpy().astype(np.int64) for c in links.flatten().flatten())
            row = np.repeat(np.arange(len(links)), np.diff(links.offsets.to_numpy()))
            at = np.searchsorted(codes, a << 32 | b)
            sums = np.zeros((3, len(links)), np.int64)
            for total, values in zip(sums, (uses, uses * bests[at], uses * totals[at]), strict=True):
                np.add.at(total, row, values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *map(pa.array, sums)], ["row", "n_links", "n_best", "count_sum"]
            )

    added = T.StructType.fromDDL("n_links long, n_best long, count_sum long")
    carried = Carried(aligned, {"links", *added.names})
    source = aligned.select(carried.row(), "links")
    schema = T.StructType([source.schema["row"], *added.fields])
    return source.mapInArrow(score, schema).select(*carried.columns(), *added.names)


def aligned_document_digests(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece vocabulary align in every document:
    their numbers, groups and links, how common the links are in the whole corpus, and a
    digest of the groups ('' without tokens). ``folder`` holds ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model``; by default it is the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    run = new_run_dir(spark, "alignment")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.parquet(f"{run}/aligned")
    aligned = spark.read.parquet(f"{run}/aligned")
    scored = score_links(aligned, link_counts(aligned))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
