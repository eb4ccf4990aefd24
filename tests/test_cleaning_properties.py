"""Properties of text cleaning on generated strings, against a plain Python
statement of the same rule."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagstream.functions import normalize_text, tag_pieces

KEEP = re.compile(r"[^a-zA-Z \t\n\x0b\f\r]")


def clean(text: str) -> str:
    kept = KEEP.sub("", text)
    trimmed = kept.strip("".join(chr(c) for c in range(0x21)))
    lowered = trimmed.lower()
    return re.sub(r"[\r\n]", " ", lowered.replace("\r\n", " "))


PIECE = st.sampled_from(list("aZ \t\n\r\x0b\x0c\x00\x1f,.#@1é日🙂") + ["\r\n"])
TEXTS = st.lists(st.lists(PIECE, max_size=30).map("".join), min_size=1, max_size=40)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_cleaning_matches_the_rule_and_its_laws(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    out = df.select("text", normalize_text(F.col("text")).alias("c"))
    rows = out.select("text", "c", normalize_text(F.col("c")).alias("cc")).collect()
    for r in rows:
        assert r["c"] == clean(r["text"])
        assert r["cc"] == r["c"]
        assert not any(ch in r["c"] for ch in "\r\n") and r["c"] == r["c"].lower()


def test_cleaning_keeps_the_right_ones_of_all_characters(spark):
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["a" + "".join(points[i : i + 5000]) + "b" for i in range(0, len(points), 5000)]
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    assert [r[0] for r in df.select(normalize_text(F.col("text"))).collect()] == [clean(t) for t in texts]


PIECES = st.lists(st.text(alphabet=st.sampled_from(list("ab,É ")), max_size=6), min_size=1, max_size=5)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(PIECES, min_size=1, max_size=20))
def test_tag_pieces_drop_every_empty_piece(spark, tag_lists):
    joined = [",".join(tags) for tags in tag_lists]
    df = spark.createDataFrame([(j,) for j in joined], "hashtags STRING")
    got = [r[0] for r in df.select(tag_pieces(F.col("hashtags"))).collect()]
    assert got == [[p for p in j.split(",") if p] for j in joined]
