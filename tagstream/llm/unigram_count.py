"""Token counts under a unigram vocabulary, without building the tokens.

A unigram tokenizer picks the segmentation whose pieces have the greatest total
score. Only the count and the score are wanted here, so the search keeps just
those for each position: an Aho-Corasick automaton lists every vocabulary piece
that ends at a position, longest first, and the best predecessor wins. Of equal
scores the earlier start, the longer last piece, wins, as in the tokenizers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.llm.carried import Carried

SPACE = "▁"  # stands for a space in piece files
UNKNOWN_PENALTY = 10.0  # below the least score of any piece
REMEMBERED_WORDS = 400_000
ROWS_AT_ONCE = 256


def read_pieces(path: str) -> tuple[list[tuple[str, float]], bool]:
    """The ordinary pieces of a piece file with their scores, and whether
    characters outside the vocabulary are spelt as bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.GetPieceSize())
    special = {i for i in ids if model.IsControl(i) or model.IsUnknown(i) or model.IsByte(i) or model.IsUnused(i)}
    pieces = [(model.IdToPiece(i), model.GetScore(i)) for i in ids if i not in special]
    return pieces, any(map(model.IsByte, ids))


class UnigramCounter:
    """Counts pieces and adds up their scores for one vocabulary."""

    def __init__(self, pieces: list[tuple[str, float]], bytes_for_unknown: bool) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.bytes_for_unknown = bytes_for_unknown
        # Where no piece crosses from a character into a following space mark, every
        # segmentation has a boundary there, and words can be counted on their own.
        crossing = re.compile(f"[^{SPACE}]{SPACE}")
        alone = any(piece == SPACE for piece, _ in pieces) and not any(crossing.search(p) for p, _ in pieces)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if alone else r"(?s).+").findall
        self.known: dict[str, tuple[int, float]] = {}

    def search(self, text: str) -> tuple[int, float]:
        """The number of pieces of the best segmentation, and its score."""
        # Per end position: score, pieces, and whether the last piece is unknown.
        best: list[tuple[float, int, bool] | None] = [(0.0, 0, False), *[None] * len(text)]
        matches = self.automaton.iter(text)
        end, held = next(matches, (len(text), None))
        for at in range(len(text)):
            score, count, single = None, 0, False
            while end == at:
                length, own = held
                single |= length == 1
                before = best[at + 1 - length]
                if score is None or before[0] + own > score:
                    score, count = before[0] + own, before[1] + 1
                end, held = next(matches, (len(text), None))
            last_unknown = False
            if not single and (score is None or best[at][0] + self.unknown > score):
                before = best[at]
                last_unknown = True
                score = before[0] + self.unknown
                if self.bytes_for_unknown:
                    count = before[1] + len(text[at].encode())
                else:  # neighbouring unknown characters make one piece
                    count = before[1] + (not before[2])
            best[at + 1] = (score, count, last_unknown)
        return best[-1][1], best[-1][0]

    def count(self, text: str) -> tuple[int, float]:
        total, score = 0, 0.0
        for word in self.words(text):
            found = self.known.get(word)
            if found is None:
                if len(self.known) >= REMEMBERED_WORDS:
                    self.known.clear()
                found = self.known[word] = self.search(word)
            total += found[0]
            score += found[1]
        return total, score


def count_tokens(
    docs: DataFrame,
    pieces: list[tuple[str, float]],
    bytes_for_unknown: bool,
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with its texts replaced by ``n_tokens`` (long) and ``score``
    (double) of the whole text's best segmentation, a space being put before it.
    Null and empty texts have no tokens and score 0. Other columns stay; one of
    the same name as a new column is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast((pieces, bytes_for_unknown))
    carried = Carried(docs, {text_col, "n_tokens", "score"})
    source = docs.select(carried.row(), F.col(text_col).alias("text"))
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("score", T.DoubleType())]
    counted = source.mapInArrow(_count_batches(shared), T.StructType([source.schema["row"], *added]))
    return counted.select(*carried.columns(), "n_tokens", "score")


def _count_batches(shared) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found = [
                    counter.count(SPACE + t.replace(" ", SPACE)) if t else (0, 0.0)
                    for t in part.column("text").to_pylist()
                ]
                counts = pa.array([n for n, _ in found], pa.int64())
                scores = pa.array([s for _, s in found], pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("row"), counts, scores], ["row", "n_tokens", "score"])

    return count


def document_token_counts(spark: SparkSession, root: str, piece_file: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, score`` of every document under the pieces and scores
    of a piece file, read as a unigram vocabulary; by default ``piece_bpe_32k.model`` in
    the folder that TOKENIZER_DIR names."""
    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, *read_pieces(piece_file))
