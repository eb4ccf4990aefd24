"""Toxicity scores: gradient-boosted trees over a few dense features.

The features describe how a text talks, not what about: how densely it uses words of
a lexicon of abuse, whether they stand near a second person, how much it shouts, and
how often words are disguised. The lexicon is learned from labelled texts, as word
beginnings, so inflected forms count too and no language needs a list of its own.
Scores of the trees are calibrated by isotonic regression on rows they did not see.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.llm.carried import Carried
from tagstream.session import new_run_dir

TRAINING_ROWS = 20_000  # labelled rows the classifier is fitted on, about
BEGINNINGS = (4, 5, 6)  # letters of a word that make lexicon entries, besides the whole word
LEAST_LIFT = 2.0  # log ratio from which an entry belongs to the lexicon
NEAR = 5  # words between an entry and a second person
REMEMBERED_WORDS = 100_000
ROWS_AT_ONCE = 256

# Pronouns and possessives of the second person in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch sie tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros su".split()
)
EDGES = ".,;:!?\"'()[]{}<>«»“”„¡¿…-"
DISGUISED = re.compile(r"[^\W\d_][\d@$*#!|+_][^\W\d_]")
STRETCHED = re.compile(r"([^\W\d_])\1\1")

FEATURES = (
    "entries a word",
    "strongest entry",
    "entries in all, as a logarithm",
    "share of entries near a second person",
    "capitals a letter",
    "exclamation and question marks a word",
    "other punctuation a word",
    "disguised words a word",
    "stretched words a word",
)


def beginnings(word: str) -> set[str]:
    """The lexicon entries that a word, in lower case and without edges, may match."""
    return {word[:n] for n in BEGINNINGS if len(word) > n} | {word} if len(word) > 2 else set()


def lift(toxic: int, clean: int, toxic_rows: int, clean_rows: int) -> float:
    """How much likelier an entry is in toxic texts, as a smoothed logarithm. Entries seen in one text or
    none count as unknown."""
    if toxic + clean < 2:
        return 0.0
    return float(np.log((toxic + 0.05) / (toxic_rows + 1) * (clean_rows + 1) / (clean + 0.5)))


class Describer:
    """Turns texts into features with a lexicon: for each entry the toxic and clean
    texts it was seen in."""

    def __init__(self, lexicon: dict[str, tuple[int, int]], rows: tuple[int, int]) -> None:
        self.lexicon = lexicon
        self.rows = rows
        self.known: dict[str, float] = {}

    def weight(self, word: str, label: int | None) -> float:
        """The greatest lift of a word's beginnings. For a text the lexicon has learned
        from, its own share is taken out first, so that training rows look like new ones."""
        bare = word.strip(EDGES)
        best = 0.0
        for entry in beginnings(bare):
            if seen := self.lexicon.get(entry):
                toxic, clean = seen[0] - (label == 1), seen[1] - (label == 0)
                best = max(best, lift(toxic, clean, *self.rows))
        return best if best >= LEAST_LIFT else 0.0

    def describe(self, text: str, label: int | None) -> list[float]:
        words = text.lower().split()
        if not words:
            return [0.0] * len(FEATURES)
        if label is None:
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            for word in set(words).difference(self.known):
                self.known[word] = self.weight(word, None)
            weights = np.fromiter(map(self.known.__getitem__, words), np.float64, len(words))
        else:
            own = {word: self.weight(word, label) for word in set(words)}
            weights = np.fromiter(map(own.__getitem__, words), np.float64, len(words))
        hits = np.flatnonzero(weights)
        near = sum(
            any(w.strip(EDGES) in SECOND_PERSON for w in words[max(0, at - NEAR) : at + NEAR + 1]) for at in hits.tolist()
        )
        raw = np.frombuffer(text.encode(), np.uint8)
        kinds = np.bincount(raw, minlength=256)
        capitals, small = kinds[65:91].sum(), kinds[97:123].sum()
        marks = kinds[[33, 63]].sum()
        n = len(words)
        return [
            len(hits) / n,
            # In coarse steps: taking out a text's own share would otherwise give away its label.
            round(5 * float(weights.max())) / 5,
            float(np.log1p(len(hits))),
            near / max(len(hits), 1),
            float(capitals / max(capitals + small, 1)),
            float(marks / n),
            float((kinds[33:48].sum() + kinds[58:65].sum() - marks) / n),
            len(DISGUISED.findall(text)) / n,
            len(STRETCHED.findall(text)) / n,
        ]


def _describe_batches(shared, added: list[str]) -> Callable:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describer = Describer(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts, labels = part.column("text").to_pylist(), part.column("label").to_pylist()
                found = [describer.describe(t or "", y) for t, y in zip(texts, labels, strict=True)]
                features = pa.array(found, pa.list_(pa.float64()))
                columns = [features if name == "features" else part.column(name) for name in added]
                yield pa.RecordBatch.from_arrays([part.column("row"), *columns], ["row", *added])
        pa.default_memory_pool().release_unused()  # the worker stays for later tasks

    return describe


def _entry_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each entry of a part of the labelled rows, the toxic and clean texts that have it."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            words = {w.strip(EDGES) for w in set((text or "").lower().split())}
            counts[label].update(set().union(*map(beginnings, words)))
    entries = list(counts[0].keys() | counts[1].keys())
    for start in range(0, len(entries), 1 << 16):
        part = entries[start : start + (1 << 16)]
        yield pa.RecordBatch.from_pydict(
            {
                "entry": pa.array(part, pa.string()),
                "toxic": pa.array([counts[1][e] for e in part], pa.int64()),
                "clean": pa.array([counts[0][e] for e in part], pa.int64()),
            }
        )


class ToxicityModel:
    """A fitted lexicon, trees and calibration, or one score for all if the labels
    did not have both kinds."""

    def __init__(self, spark: SparkSession, labelled: DataFrame) -> None:
        """``labelled`` has ``text`` and ``label``, 1 for toxic and 0 for clean."""
        folder = new_run_dir(spark, "toxicity")
        labelled.select("text", "label").write.parquet(f"{folder}/labelled")
        rows = spark.read.parquet(f"{folder}/labelled")
        clean, toxic = rows.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
        self.constant = None if clean and toxic else float(toxic > 0)
        if self.constant is not None:
            return
        entries = rows.mapInArrow(_entry_counts, "entry string, toxic long, clean long").groupBy("entry")
        seen = entries.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        # With one text fewer the lift may still pass, so entries just below it stay.
        ratio = F.log((F.col("toxic") + 0.05) / (toxic + 1) * (clean + 1) / F.greatest(F.col("clean") - 0.5, F.lit(0.5)))
        kept = seen.where((F.col("toxic") > 1) & (ratio >= LEAST_LIFT)).toArrow()
        pairs = zip(kept["toxic"].to_pylist(), kept["clean"].to_pylist(), strict=True)
        lexicon = dict(zip(kept["entry"].to_pylist(), pairs, strict=True))
        self.shared = spark.sparkContext.broadcast((lexicon, (toxic, clean)))

        # Copies of a text are on one side; texts that only look alike in their features are not.
        split = rows.withColumn("unseen", F.pmod(F.xxhash64("text"), F.lit(4)) == 0)
        self._features(split, F.col("label")).write.parquet(f"{folder}/features")
        described = spark.read.parquet(f"{folder}/features").withColumn("vector", array_to_vector("features"))
        self.trees = GBTClassifier(
            featuresCol="vector", labelCol="label", maxIter=12, maxDepth=3, stepSize=0.3, seed=1
        ).fit(described.where("not unseen"))
        unseen = self.trees.transform(described.where("unseen")).select("label", self._raw())
        self.calibration = None
        # Rows of one kind only would calibrate every score to that kind.
        if described.where("unseen").select("label").distinct().count() == 2:
            self.calibration = IsotonicRegression(featuresCol="margin", labelCol="label").fit(
                unseen.withColumn("label", F.col("label").cast("double"))
            )

    @staticmethod
    def _raw() -> Column:
        return vector_to_array("rawPrediction")[1].alias("margin")

    def _features(self, docs: DataFrame, label: Column, keep_text: bool = False) -> DataFrame:
        """``docs`` with ``features`` instead of ``text``, or beside it. ``label`` is null but
        for rows that the lexicon has learned from."""
        carried = Carried(docs, {"text"})
        source = docs.select(carried.row(), F.col("text"), label.cast("int").alias("label"))
        added = [T.StructField("features", T.ArrayType(T.DoubleType()))] + [source.schema["text"]] * keep_text
        names = [field.name for field in added]
        described = source.mapInArrow(_describe_batches(self.shared, names), T.StructType([source.schema["row"], *added]))
        return described.select(*carried.columns(), *names)

    def score(self, docs: DataFrame, id_col: str) -> DataFrame:
        """``id, score`` for every row of ``docs`` (``text`` and ``id_col``), null and
        empty texts included: from 0 to 1, the likelihood of being toxic."""
        return self._score(docs.select(F.col(id_col).alias("id"), "text")).select("id", "score")

    def _score(self, own: DataFrame, keep_text: bool = False) -> DataFrame:
        """``own`` (``id``, ``text``) with ``score``. Texts come back only if asked for; either
        way each goes to Python once."""
        kept = ["id", "text"] if keep_text else ["id"]
        if self.constant is not None:
            return own.select(*kept, F.lit(self.constant).alias("score"))
        ready = self._features(own, F.lit(None), keep_text).withColumn("vector", array_to_vector("features"))
        scored = self.trees.transform(ready).select(*kept, self._raw(), vector_to_array("probability")[1].alias("plain"))
        if self.calibration is None:
            return scored.select(*kept, F.col("plain").alias("score"))
        likely = F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction"))
        return self.calibration.transform(scored).select(*kept, likely.alias("score"))

    def below(self, docs: DataFrame, threshold: float) -> DataFrame:
        """The rows of ``docs``, of any columns, whose ``text`` scores below ``threshold``."""
        others = Carried(docs, {"text"})
        scored = self._score(docs.select(others.row().alias("id"), "text"), keep_text=True)
        own = {c: F.col(f"id.c{i}").alias(c) for i, c in enumerate(others.names)} | {"text": F.col("text")}
        return scored.where(F.col("score") < threshold).select(*(own[c] for c in docs.columns))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model fitted on about ``training_rows`` labelled documents that are not held
    out, chosen by a hash of their id. ``labels`` has ``doc_id`` and ``toxic``; other
    values than 0 and 1 are left out, and of several labels of an id the greatest counts."""
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    share = min(1.0, training_rows / max(usable.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1_000_000)) < int(share * 1_000_000)
    # The sample is bounded by training_rows, so it is small enough to send everywhere.
    sample = F.broadcast(usable.where(drawn))
    return ToxicityModel(docs.sparkSession, docs.select("doc_id", "text").join(sample, "doc_id"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = model.score(docs, "doc_id")
    return scored.select(
        F.col("id").alias("doc_id"),
        held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    return model.below(docs, threshold)
