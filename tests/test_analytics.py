"""Sketch, similarity and graph jobs against brute-force versions on the small tables."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from tagstream.operators import graph
from tagstream.operators.posts import current_posts
from tagstream.operators.validation import statuses_to_posts
from tagstream.sources.tables import read_statuses


def _exact(spark, root, job):
    return {r[0]: r[1:] for r in job(spark, root).collect()}


def _word_sets(spark, root):
    cur = current_posts(statuses_to_posts(read_statuses(spark, root))).collect()
    sets = {r["id"]: set(w for w in r["content"].split() if w) for r in cur}
    return {i: s for i, s in sets.items() if len(s) >= 5}


def test_pagerank_against_dense_solve(spark):
    # A made-up graph: a weighted triangle, a pendant edge and an isolated tag.
    edges = [("a", "b", 2), ("b", "c", 1), ("a", "c", 1), ("c", "d", 3)]
    tags = ["a", "b", "c", "d", "e"]
    both = edges + [(d, s, w) for s, d, w in edges]
    v = spark.createDataFrame([(t,) for t in tags], "tag STRING")
    e = spark.createDataFrame(both, "src STRING, dst STRING, w LONG")
    got = {r["tag"]: r["rank"] for r in graph.pagerank(v, e).collect()}
    n = len(tags)
    idx = {t: i for i, t in enumerate(tags)}
    m = np.zeros((n, n))
    out = {t: sum(w for s, _, w in both if s == t) for t in tags}
    for s, d, w in both:
        m[idx[d], idx[s]] += w / out[s]
    dangling = np.array([1.0 if out[t] == 0 else 0.0 for t in tags])
    a = np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling) / n)
    want = np.linalg.solve(a, np.full(n, 0.15 / n))
    for t in tags:
        assert abs(got[t] - want[idx[t]]) <= 1e-6 * want[idx[t]]
