"""Fingerprint classes, lexical search and token alignment against plain Python versions.
All texts and fingerprints are made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from tagstream.llm import simhash_join, token_alignment
from tagstream.llm.lexical_search import search_texts
from tagstream.llm.simhash_join import close_pairs, fingerprint, near_duplicates
from tagstream.llm.token_alignment import align_tokens, link_counts, score_links

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan willow Älder 柳".split()
EXTRA = "doc_id long, text string, print long, key string, score int"


def made_up_texts(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = [None, "", " \n\t ", "oak", "OAK", "Oak\x0bpine", "elm " * 30_000]
    for _ in range(40):
        words = rng.choices(WORDS, k=rng.randint(1, 60))
        texts += [" ".join(words), "\n".join(words[:-1] + [rng.choice(WORDS)]), "  ".join(words).upper()]
    rows = [(i, t, i, "k", None) for i, t in enumerate(texts)]
    return rows + [rows[9], (None, texts[10], None, None, None), (9, texts[20], None, None, None)]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(made_up_texts(5), EXTRA).repartition(3)


def plain_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reached(values: list[int], linked) -> dict[int, int]:
    """For each value the least one it reaches over links."""
    reached = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in reached:
            for b in reached:
                if reached[b] < reached[a] and linked(a, b):
                    reached[a], changed = reached[b], True
    return reached


def test_fingerprints_do_not_depend_on_how_a_text_is_read(monkeypatch):
    for _, text, *_ in made_up_texts(1):
        assert fingerprint(text) % 2**64 == plain_fingerprint(text)
    monkeypatch.setattr(simhash_join, "BLOCK_BYTES", 7)
    for _, text, *_ in made_up_texts(2)[7:]:
        assert fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_fingerprint_classes_equal_all_pairs(texts):
    rows = texts.collect()
    prints = {plain_fingerprint(r.text) for r in rows}
    reached = least_reached(list(prints), lambda a, b: (a ^ b).bit_count() <= 2)
    least = {}
    for r in rows:
        root = reached[plain_fingerprint(r.text)]
        least[root] = min(least.get(root, math.inf), math.inf if r.doc_id is None else r.doc_id)
    want = Counter((r.doc_id, plain_fingerprint(r.text), least[reached[plain_fingerprint(r.text)]]) for r in rows)
    got = near_duplicates(texts).collect()
    assert Counter((r["id"], r["print"] % 2**64, r.component_id) for r in got) == want


@pytest.mark.parametrize("many", [4096, 3, 0])
def test_close_pairs_are_the_same_however_crowded_the_keys(spark, many):
    rng = random.Random(3)
    prints = set()
    for _ in range(12):
        middle = rng.getrandbits(64)
        prints |= {middle ^ 1 << rng.randrange(64) ^ (1 << rng.randrange(64)) * rng.randrange(2) for _ in range(12)}
    signed = [p - (p >> 63 << 64) for p in prints]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2}
    found = close_pairs(spark.createDataFrame([(p,) for p in signed], "print long"), many).collect()
    assert {tuple(sorted(r)) for r in found} == want and len(want) > 100


def plain_search(docs, items, k):
    def terms(text):
        return re.findall(r"[0-9a-z\u0080-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(r.doc_id, Counter(terms(r.text))) for r in docs]
    n, words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    for item_id, text in items:
        found = []
        for doc_id, own in counts:
            length = 75 + 25 * sum(own.values()) * n // words if words else 0
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                * (10**9 * own[t] // (1000 * own[t] + 12 * length))
                for t in terms(text)
                if t in own
            )
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize("block_terms", [100_000, 5])
def test_lexical_search_equals_scoring_every_text(spark, texts, block_terms):
    items = [(1, "Birch, birch cedar"), (2, "柳 älder oak-pine 77"), (3, None), (4, "unheard"), (None, "elm fir"), (5, "...")]
    query = spark.createDataFrame(items, "item_id long, text string")
    got = search_texts(texts, query, k=7, block_terms=block_terms)
    assert Counter(map(tuple, got.collect())) == Counter(plain_search(texts.collect(), items, 7))


def test_searches_of_empty_tables(spark, texts):
    none = texts.limit(0)
    items = spark.createDataFrame([(1, "oak")], "item_id long, text string")
    assert search_texts(none, items).isEmpty() and search_texts(texts, items.limit(0)).isEmpty()
    assert near_duplicates(none).isEmpty()


ODD = [
    "Don't 12 stop…\n\n  now 🙂 <|endoftext|> <s>",
    "spaces  between   and behind  ",
    " one in front",
    "with ▁ the mark of a space",
    "naïve façade 柳が揺れる\x00\x07  x",
    "\r\n\t",
    "x",
    None,
    "",
    "w" * 5_000,
    "many words of a long text " * 3_000,
]


@pytest.fixture(scope="module")
def aligned(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(i, t, "kept", 0) for i, t in enumerate(ODD * 2)], "doc_id long, text string, row string, links int")
    found = align_tokens(docs.repartition(2), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return found.cache()


def plain_groups(text):
    """The groups of a text, and the ids that end together."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte = token_alignment._byte_of_char()
    a = [(i, bytes(byte[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + text, add_special_tokens=False).ids]
    b = [
        (i, bytes([int(b_side.IdToPiece(i)[3:5], 16)]) if b_side.IsByte(i) else b_side.IdToPiece(i).replace("▁", " ").encode())
        for i in b_side.encode(text)
    ]
    if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
        return [], []
    groups, links, own_a, own_b, ahead = [], [], [], [], 0
    while a or b:
        side, own, sign = (a, own_a, 1) if ahead <= 0 else (b, own_b, -1)
        i, token = side.pop(0)
        own.append(i)
        ahead += sign * len(token)
        if ahead == 0:
            groups.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
            links.append((own_a[-1], own_b[-1]))
            own_a, own_b = [], []
    return groups, links


def test_alignment_equals_walking_both_token_lists(aligned):
    counts = {(r.a, r.b): r.uses for r in link_counts(aligned).collect()}
    best = {}
    for (_, b), uses in counts.items():
        best[b] = max(best.get(b, 0), uses)
    scored = {r.doc_id: r for r in score_links(aligned, link_counts(aligned)).collect()}
    every = Counter()
    for doc_id, text in enumerate(ODD * 2):
        groups, links = plain_groups(text) if text else ([], [])
        got = scored[doc_id]
        assert got.groups == ";".join(groups) and got.row == "kept"
        assert (got.n_groups, got.n_links) == (len(groups), len(links))
        assert got.count_sum == sum(counts[pair] for pair in links)
        assert got.n_best == sum(counts[a, b] == best[b] for a, b in links)
        every.update(links)
    assert counts == every
    assert scored[3].n_a == scored[3].n_b == 0  # the mark reads as a space


def test_alignment_of_long_texts_in_parts(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        own = token_alignment.Tokenizers(a.read(), b.read())
    whole = token_alignment._align_texts(ODD, own)
    monkeypatch.setattr(token_alignment, "PART_CHARS", 9)
    for one, parts in zip(whole, token_alignment._align_texts(ODD, own), strict=True):
        assert ";".join(one.groups) == ";".join(parts.groups)
        assert (one.counts == parts.counts).all() and (one.summed_links() == parts.summed_links()).all()
