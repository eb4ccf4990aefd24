"""Searches, mixing, URL rules, quotations and toxicity on made-up rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagstream.llm.pivot_search import GROUP_VECTORS, choose_pivots, distances, grouped, pivot_search, top_products
from tagstream.llm.quote_links import link_quotations
from tagstream.llm.source_mix import cycled_weights, fill_to_weights, mix_sources, repeat_to_mix
from tagstream.llm.toxicity import drop_toxic, fit_toxicity, held_out
from tagstream.llm.url_rules import judge_urls
from tagstream.llm.vantage_search import nearest_vectors


def odd_vectors(spark, whole: bool):
    draw = random.Random(1)
    rows = [(i, [float(draw.randrange(-9, 9)) + (not whole) * draw.random() for _ in range(6)]) for i in range(300)]
    rows += [(400 + i, rows[7][1]) for i in range(30)]  # copies tie
    good = list(rows)
    rows += [(500, None), (501, [1.0, None] * 3), (502, [math.nan] * 6), (503, [math.inf] * 6), (504, []), (None, [1.0] * 6)]
    return spark.createDataFrame(rows, "id long, vector array<double>"), good


@pytest.mark.parametrize("whole", [True, False])
def test_searches_equal_brute_force(spark, whole):
    vectors, good = odd_vectors(spark, whole)
    search = top_products if whole else lambda v, q, k: nearest_vectors(v, q, k, relax=1.0)
    found = search(vectors, F.col("id") % 20 == 0, 5).orderBy("query_id", "rank").collect()
    want = []
    for query, own in (r for r in good if r[0] % 20 == 0):
        scores = sorted((-float(np.dot(own, v)), i) for i, v in good if i != query)[:5]
        want += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    assert [(r.query_id, r["rank"]) for r in found] == [w[:2] for w in want]
    assert [r.score for r in found] == pytest.approx([w[3] for w in want])
    if whole:
        assert [r.id for r in found] == [w[2] for w in want]
    assert search(vectors.limit(0), F.col("id") % 20 == 0, 5).count() == 0


def test_searches_read_their_vectors_once_after_counting_them(spark, tmp_path):
    vectors, _ = odd_vectors(spark, True)
    vectors.write.parquet(f"{tmp_path}/vectors")
    found = top_products(spark.read.parquet(f"{tmp_path}/vectors"), F.col("id") % 20 == 0, 5)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def clustered_vectors(count: int) -> np.ndarray:
    draw = np.random.default_rng(3)
    centres = draw.integers(-40, 40, (12, 8))
    return (centres[draw.integers(0, 12, count)] + draw.integers(-3, 4, (count, 8))).astype(float)


def test_groups_hold_neighbours_and_the_range_of_their_distances():
    vectors = clustered_vectors(3 * GROUP_VECTORS + 5)
    pivots = choose_pivots(vectors, 12)
    order, starts, nearest, furthest = grouped(vectors, pivots)
    assert sorted(order) == list(range(len(vectors)))
    table = distances(vectors, pivots)
    for group, members in enumerate(np.split(order, starts[1:])):
        assert (table[members].min(0) == nearest[group]).all() and (table[members].max(0) == furthest[group]).all()
    closest = table.argmin(1)[order]
    assert (np.diff(closest) >= 0).all()


@pytest.mark.parametrize("k", [4, GROUP_VECTORS + 9])
def test_pivot_search_over_several_groups_equals_brute_force(k):
    vectors = clustered_vectors(3 * GROUP_VECTORS + 5)
    vectors[100:700] = vectors[100]  # many ties
    ids = np.arange(len(vectors)) // 2  # every id stands twice
    asking = np.append(np.arange(0, 300, 7), 10**6)
    queries = np.vstack([vectors[2 * asking[:-1]], np.zeros(8)])
    place, scores = pivot_search(vectors, ids, queries, asking, k)
    for i, query in enumerate(queries):
        products = np.where(ids == asking[i], -np.inf, vectors @ query)
        want = np.argsort(-products, kind="stable")[:k]
        assert (place[i] == want).all() and (scores[i] == products[want]).all()


def test_shares_stop_at_their_limit(spark):
    sources = spark.createDataFrame([("a", 10, 5), ("b", 100, 2), ("c", 1000, 1)], "source string, source_size long, weight int")
    filled = {r.source: r.target for r in fill_to_weights(sources, 300.0, 1.0).collect()}
    assert filled == pytest.approx({"a": 10, "b": 100, "c": 190})
    over = fill_to_weights(sources, 9000.0, 2.0).collect()
    assert [r.target for r in over] == [20, 200, 2000]


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 9), ["a", "b", None][i % 3], i) for i in range(300)] + [(None, None, "a", 0), (5, "x", "d", 1)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, source string, size long")
    mixed = mix_sources(docs, cycled_weights(docs)).collect()
    assert len(mixed) == docs.count()
    assert all(r.taken == r.copies * r["size"] + r.part <= 2 * r["size"] for r in mixed)
    for source in ("a", "b", None):
        own = [r for r in mixed if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
    assert sorted(map(str, mixed)) == sorted(map(str, mix_sources(docs, cycled_weights(docs)).collect()))
    assert repeat_to_mix(docs, cycled_weights(docs)).columns == docs.columns
    assert mix_sources(docs.limit(0), cycled_weights(docs)).count() == 0


def test_url_rules(spark):
    urls = [
        None,
        "",
        "no scheme",
        "http://Example.com/en/x?q#f",
        "http://www.example.com/en/",
        "http://notexample.com/en/",
        "https://m.example.com/en",
        "http://a.net/es/1",
        "x://b.net?/es/",
        "http://a.net/es/1",
    ]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    judged = judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert got == {
        0: ("", "", None, "allow"),
        1: ("", "", None, "allow"),
        2: ("", "", None, "allow"),
        3: ("example.com", "/en/x", "example.com/en/", "block"),
        4: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        5: ("notexample.com", "/en/", "com/", "allow"),
        6: ("m.example.com", "/en", "com/", "allow"),
        7: ("a.net", "/es/1", "net/es/", "block"),
        8: ("b.net", "", None, "allow"),
        9: ("a.net", "/es/1", "net/es/", "block"),
    }


def test_quotations(spark):
    # Made-up messages: a chain of replies, one of them to the first message again.
    rows = [
        (1, 0, "Shall we meet?\nAt noon."),
        (1, 1, "> Shall we  MEET?\nYes."),
        (1, 2, "> > Shall we meet?\n> Yes.\n\nWhere?"),
        (1, 3, ">At noon.\nToo early."),
        (1, 4, "> never written\nHm."),
        (1, 5, None),
        (2, 0, "> Yes.\nAnother scope."),
        (None, 1, "> Yes.\nlost"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, text string")
    got = {(r.conv_id, r.turn): (r.answers, r.thread, r.depth, r.own_text) for r in link_quotations(messages).collect()}
    assert got == {
        (1, 0): (None, 0, 0, "Shall we meet?\nAt noon."),
        (1, 1): (0, 0, 1, "Yes."),
        (1, 2): (1, 0, 2, "Where?"),
        (1, 3): (0, 0, 1, "Too early."),
        (1, 4): (None, 4, 0, "Hm."),
        (1, 5): (None, 5, 0, None),
        (2, 0): (None, 0, 0, "Another scope."),
        (None, 1): (None, None, 0, "lost"),
    }
    assert link_quotations(messages.limit(0)).count() == 0


def test_quotations_of_repeated_lines(spark):
    # Made-up messages that share greetings and signatures, and one that is sent twice.
    end = "Best regards,\nJohn Smith"
    texts = [
        f"Hi all,\nLunch?\n{end}",
        "yes",
        f"Hi all,\nTea at four?\n{end}",
        "> Hi all,\n> Tea at four?\n> Best regards,\n> John Smith\nFine.",
        "> Lunch?\n> Best regards,\n> John Smith\nNo.",
        "yes",
        "> yes\nGood.",
        "> Lunch?\nLate.\n> Tea at four?\n> Best regards,\nEarly.",
    ]
    messages = spark.createDataFrame(list(enumerate(texts)), "turn long, text string").withColumn("conv_id", F.lit(1))
    got = {r.turn: r.answers for r in link_quotations(messages).collect()}
    assert got == {0: None, 1: None, 2: None, 3: 2, 4: 0, 5: None, 6: 5, 7: 2}


def test_toxicity_on_held_out_rows(spark):
    # Made-up words; the insults are invented too and inflected at random.
    draw = random.Random(3)
    calm = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(300)]
    rows = []
    for i in range(900):
        words = draw.choices(calm, k=40)
        if i % 5 == 0:
            words[3::9] = ["zorg" + draw.choice(calm), "vlint"] * 2 + ["zorgs"]
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    rows += [(None, None, 0), (2000, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int")
    labels = docs.where("doc_id < 900").select("doc_id", F.col("id").alias("toxic"))
    model = fit_toxicity(docs, labels)
    scored = model.score(docs.withColumn("both", F.struct("doc_id", "id")), "both").collect()
    assert len(scored) == len(rows)
    assert all(0 <= r.score <= 1 for r in scored)
    unseen = {r.doc_id for r in docs.where(held_out(F.col("doc_id"))).collect()}
    judged = [(r.score >= 0.3, r.id.id == 1) for r in scored if r.id.doc_id in unseen]
    assert sum(a == b for a, b in judged) / len(judged) > 0.95
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and 0 < kept.count() < len(rows)
    none = fit_toxicity(docs, labels.where("toxic = 0"))
    assert drop_toxic(docs, none).count() == len(rows)
