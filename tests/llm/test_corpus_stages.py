"""The pipeline's operators one after another on odd and empty tables. All texts are made up."""

import pytest
from pyspark.sql import functions as F

from tagstream.llm.line_runs import drop_repeated_lines
from tagstream.llm.ngram_join import keep_one_of_each
from tagstream.llm.source_mix import mix_sources, repeat_to_mix
from tagstream.llm.toxicity import drop_toxic, fit_toxicity

DOCS = "doc_id long, text string, lang string, source string, id int, score int, row string, features int, size int, cut int"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n", "short", "good day to all of you here " * 4]
    texts += [f"text {i} says {'vile rubbish you fool' if i % 4 == 0 else 'kind and useful things'} number {i}" + " or so" * (i % 11) for i in range(400)]
    texts += ["long word " * 50_000]
    rows = [(i, t, "en", [None, "a", "b", "a"][i % 4], i, 1, "r", 2, 3, 4) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[7], (None, None, *rows[8][2:])], DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 4 == 1 and i > 4)) for i in range(405)], "doc_id long, toxic int")


@pytest.mark.parametrize("empty", [False, True])
def test_stages_in_a_row(docs, labels, empty):
    rows = docs.limit(0) if empty else docs
    clean = drop_toxic(rows, fit_toxicity(rows, labels))
    single = keep_one_of_each(drop_repeated_lines(clean))
    weights = single.groupBy("source").agg(F.lit(1).alias("weight"), F.lit(0).alias("source_size"))
    mixed = repeat_to_mix(single, weights)
    assert clean.columns == single.columns == mixed.columns == docs.columns
    assert mixed.isEmpty() == empty
    if not empty:
        toxic = F.col("text").contains("vile")
        assert clean.where(toxic).isEmpty() and clean.where(~toxic | F.col("text").isNull()).count() == docs.where(~toxic | F.col("text").isNull()).count()
        assert {r.text for r in mixed.select("text").collect()} <= {r.text for r in docs.select("text").collect()}


def test_repeated_rows_follow_the_mix(docs):
    weights = docs.select("source").distinct().withColumn("weight", F.when(F.col("source") == "a", 5).otherwise(1))
    mixed = mix_sources(docs, weights).where("doc_id is not null").groupBy("doc_id").agg(F.max("copies").alias("copies"), F.max("part").alias("part"), F.max("size").alias("size"), F.count("*").alias("rows"))
    came = {r.doc_id: r["count"] for r in repeat_to_mix(docs, weights).groupBy("doc_id").count().collect()}
    for r in mixed.collect():
        times = r.copies + (2 * r.part >= r.size) if r["size"] else 1
        assert came.get(r.doc_id, 0) == times * r.rows
