"""Line runs against trying every run of every document. All texts are made up for the tests."""

import random
from collections import Counter

import pytest

from tagstream.llm.line_runs import drop_repeated_lines

LINES = ["", "a", "bb", "ccc", "a line of fourteen"[:14], "one of thirty characters......"]


def plain_removal(texts: list[str | None], min_chars: int) -> list[str | None]:
    """Texts without the lines of any run that an earlier one, or a place further up, has."""
    seen, left = set(), []
    for text in texts:
        lines = text.split("\n") if text is not None else []
        gone = [False] * len(lines)
        for first in range(len(lines)):
            for last in range(first, len(lines)):
                run = tuple(lines[first : last + 1])
                if sum(map(len, run)) >= min_chars:
                    if run in seen:
                        gone[first : last + 1] = [True] * len(run)
                    seen.add(run)
        kept = [line for line, cut in zip(lines, gone, strict=True) if not cut]
        if kept or not lines:
            left.append(text if text is None else "\n".join(kept))
    return left


@pytest.mark.parametrize("seed, min_chars, lines", [(1, 14, 6), (2, 20, 9), (3, 3, 12), (4, 40, 30), (5, 1, 4)])
def test_removal_equals_trying_every_run(spark, seed, min_chars, lines):
    rng = random.Random(seed)
    pool = LINES[: 3 + seed % 4] + [f"{i} and some more" for i in range(3)]
    texts = [None, ""] + ["\n".join(rng.choices(pool, k=rng.randint(1, lines))) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = drop_repeated_lines(docs, min_chars).select("text").collect()
    assert Counter(r.text for r in got) == Counter(plain_removal(texts, min_chars))


def test_a_run_put_together_from_two_documents_stays(spark):
    a, b, c = (f"{x} has fourteen" for x in "abc")
    docs = spark.createDataFrame([(1, f"{a}\n{b}"), (2, f"{b}\n{c}"), (3, f"{a}\n{b}\n{c}")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {r.doc_id: r.text for r in docs.collect()}


def test_very_long_texts(spark):
    passage = "\n".join(f"line {i} of a long passage" for i in range(5_000))
    docs = spark.createDataFrame([(1, "top\n" + passage), (2, passage + "\nend"), (3, "x" * 1_000_000)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert found == {1: "top\n" + passage, 2: "end", 3: "x" * 1_000_000}
