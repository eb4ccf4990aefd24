"""Mixing, URL rules and quotation links against plain Python versions on random rows.
All sources, URLs and messages are made up for the tests."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from tagstream.llm.quote_links import link_quotations
from tagstream.llm.source_mix import fill_to_weights
from tagstream.llm.url_rules import judge_urls


@pytest.mark.parametrize("seed", range(4))
def test_shares_equal_a_plain_fill(spark, seed):
    draw = random.Random(seed)
    sources = [(i, draw.choice([0, 3, 40, 500, 6000]), draw.choice([0, 1, 2, 5])) for i in range(9)]
    total = 1.5 * sum(size for _, size, _ in sources)
    held = {}
    while True:
        free = [s for s in sources if s[0] not in held]
        level = (total - sum(held.values())) / (sum(w for *_, w in free) or 1)
        over = {i: 2 * size for i, size, w in free if w * level > 2 * size}
        if not over:
            break
        held |= over
    want = {i: held.get(i, w * level) for i, _, w in sources}
    rows = spark.createDataFrame(sources, "source int, source_size long, weight int")
    assert {r.source: r.target for r in fill_to_weights(rows, total, 2.0).collect()} == pytest.approx(want)


def plain_verdict(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url)
    if not found:
        return None, "allow"
    host, path = found[1].lower(), found[2]
    fits = []
    for rule, verdict in rules:
        name, _, start = rule.partition("/")
        if f".{host}".endswith(f".{name}") and path.startswith(f"/{start}"):
            fits.append((len(rule), rule, verdict))
    return max(fits)[1:] if fits else (None, "allow")


def test_rules_equal_trying_all_of_them(spark):
    draw = random.Random(5)
    parts = ["a", "b", "ab", "a-b", "com"]

    def address(most):
        host = ".".join(draw.choices(parts, k=draw.randint(1, most)))
        return f"{host}/" + "".join(f"{p}{draw.choice(['/', '', '.'])}" for p in draw.choices(parts, k=draw.randint(0, 2)))

    # Some rules come twice, with both verdicts.
    rules = sorted({(address(2), draw.choice(["allow", "block"])) for _ in range(120)})
    urls = [draw.choice(["http://", "x://", "HTTP://W.", ""]) + address(4) + draw.choice(["", "?a/b", "#a"]) for _ in range(600)]
    pages = spark.createDataFrame([(i, u, "own", "own", "own") for i, u in enumerate(urls)], "id int, url string, won string, j string, judged string")
    judged = judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string"))
    assert judged.columns == [*pages.columns, "host", "path", "rule", "verdict"]
    assert {r.id: (r.rule, r.verdict) for r in judged.collect()} == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), spark.createDataFrame(rules, "rule string, verdict string")).count() == 0


def plain_answers(texts):
    """For each text the place of the earlier one it quotes, or None."""
    runs = []
    for text in texts:
        lines = [(len(re.match(r"[> ]*", line)[0].replace(" ", "")), line.lstrip("> ")) for line in text.split("\n")]
        runs.append([(level, tuple(line for _, line in run)) for level, run in groupby(lines, lambda pair: pair[0])])
    answers = []
    for place, own in enumerate(runs):
        chars = Counter()
        for level, run in own:
            if level == 0:
                continue
            whole = [p for p in range(place) if (0, run) in runs[p]]
            if whole:
                chars[level, whole[-1]] += sum(map(len, run))
                continue
            writers = {i: [p for p in range(place) if any(lv == 0 and line in r for lv, r in runs[p])] for i, line in enumerate(run)}
            known = {i: p[-1] for i, p in writers.items() if p}
            if known:
                chars[level, min(known.values())] += sum(len(run[i]) for i in known)
        best = max(((-level, n, answer) for (level, answer), n in chars.items()), default=None)
        answers.append(best and best[2])
    return answers


def test_answers_equal_a_plain_search(spark):
    draw = random.Random(8)
    lines = ["hi all", "yes", "see you", "lunch at noon", "tea at four", "best regards", "ann", "too late", "fine by me"]
    rows, want = [], {}
    for scope in range(6):
        texts = []
        for _ in range(40):
            text = []
            for mark in draw.choices(["> ", "> > ", ">"], k=draw.randint(0, 2)):
                source = draw.choice(texts or ["no"]).split("\n")
                start = draw.randrange(len(source))
                text += [mark + line.lstrip("> ") for line in source[start : start + draw.randint(1, 4)]]
            texts.append("\n".join(text + draw.choices(lines, k=draw.randint(1, 4))))
        rows += [(scope, place, text, "own", 1) for place, text in enumerate(texts)]
        for place, answer in enumerate(plain_answers(texts)):
            thread, depth = (place, 0) if answer is None else (want[scope, answer][1], want[scope, answer][2] + 1)
            want[scope, place] = (answer, thread, depth)
    messages = spark.createDataFrame(rows, "conv_id int, turn int, text string, thread string, level int")
    # A message that comes twice counts as one, and both rows stay.
    found = link_quotations(messages.unionByName(messages.where("turn = 3"))).collect()
    assert len(found) == len(rows) + 6
    assert {(r.conv_id, r.turn): (r.answers, r.thread, r.depth) for r in found} == want
