"""A training corpus from raw documents, in five stages.

Toxic documents go first, then line runs that earlier documents already hold, then
near duplicates. What is left is mixed to source weights and encoded. Each stage
writes Parquet under the folder in ``spark.checkpoint.dir`` and the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.byte_bpe import Vocabulary, decode_ids, encode_texts
from tagstream.llm.line_runs import drop_repeated_lines
from tagstream.llm.ngram_join import keep_one_of_each
from tagstream.llm.source_mix import repeat_to_mix, word_count
from tagstream.llm.toxicity import drop_toxic, fit_toxicity
from tagstream.session import new_run_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not read as toxic, by a model fitted on the labelled ones."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the line runs of earlier ones; ``n_chars`` follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that each source has a share by the root of its size, in a
    mix 1.25 times as large as the documents; none comes more than twice."""
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("size"))
    return repeat_to_mix(docs, sizes.select("source", F.sqrt("size").alias("weight")), share_of_all=1.25)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as token ids, with whether they decode to the same bytes."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = Vocabulary(spark, path)
    decoded = decode_ids(encode_texts(docs.withColumn("digest", F.sha2("text", 256)), vocabulary), vocabulary)
    same = F.coalesce(F.sha2("decoded", 256) == F.col("digest"), F.size("ids") == 0)
    return decoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("mixing sources to target weights", source_mix),
    ("byte-level BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
