"""Text operators against plain Python versions. All texts are made up for the tests."""

import itertools
import os
import random
import re
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tagstream.llm import byte_bpe, ngram_join
from tagstream.llm.byte_bpe import PATTERN, ByteBpe, Vocabulary, decode_ids, encode_texts, read_ranks
from tagstream.llm.line_runs import drop_repeated_lines
from tagstream.llm.ngram_join import keep_one_of_each, near_duplicates
from tagstream.llm.perfect_hash import PerfectHash
from tagstream.llm.shingles import shingle_sets
from tagstream.llm.unigram_count import count_tokens, read_pieces

LINE = "a line that is long enough to count as a copy of its own"
WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen".split()
DOCS = "doc_id long, text string, source string, row string, size int"


def near(change: int) -> str:
    return " ".join([*WORDS * 3, f"x{change}"])


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        (1, near(0), "a", "r", 1),
        (2, near(1), "a", "r", 2),
        (3, near(0).upper(), "b", "r", 3),
        (3, near(0).upper(), "b", "r", 3),
        (None, near(2), None, None, None),
        (4, "", "a", "r", 4),
        (5, None, "a", "r", 5),
        (6, "short\ttext", "a", "r", 6),
        (7, "short text", "a", "r", 7),
        (8, " \n ", "a", "r", 8),
        (9, "w " * 60_000, "a", "r", 9),
        (10, "Don't 12 stop…\n\n  now 🙂 <|endoftext|>", "a", "r", 10),
    ]
    return spark.createDataFrame(rows, DOCS)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_components(rows, width, percent):
    sets = [shingles(text, width) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for g, (i, _) in zip(group, rows, strict=True):
        least[g].append(i)
    ids = {g: min((i for i in own if i is not None), default=None) for g, own in least.items()}
    return sorted(((i, len(s), ids[g]) for g, s, (i, _) in zip(group, sets, rows, strict=True)), key=str)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(odd_docs, width, percent):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    found = near_duplicates(odd_docs, width=width, percent=percent).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute_components(rows, width, percent)


@pytest.mark.parametrize(("width", "percent"), [(1, 70), (4, 85)])
def test_near_duplicates_of_edited_texts_equal_all_pairs(spark, width, percent):
    # Made-up texts of 1 to 60 words from a small vocabulary, most of them edited copies of others.
    draw = random.Random(width)
    texts = [draw.choices(range(90), k=draw.choice([1, 2, 3, 5, 8, 20, 60])) for _ in range(60)]
    for _ in range(180):
        copy = list(draw.choice(texts))
        for _ in range(draw.randint(1, 3)):
            copy[draw.randrange(len(copy))] = draw.randrange(90)
        texts.append(copy)
    rows = [(i, " ".join(f"w{w}" for w in text)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs, width=width, percent=percent).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute_components(rows, width, percent)


def test_near_duplicates_of_many_similar_texts(spark):
    # More texts share each n-gram than are tried pair by pair, and fill several tiles.
    shared = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*shared, f"a{i}", f"b{i % 7}"])) for i in range(1100)]
    rows += [(5000, " ".join(reversed(shared)))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2, percent=80).collect()
    assert {r.component_id for r in found} == {0, 5000}


@pytest.mark.parametrize("chain", [False, True])
def test_large_groups_send_each_text_few_times(spark, monkeypatch, chain):
    # Made-up texts, either all alike or each like its neighbours only, and tiles of 16 texts.
    n, sent, compare = 200, spark.sparkContext.accumulator(0), ngram_join._tile_links

    def counted(width, percent):
        links = compare(width, percent)

        def tile_links(table):
            sent.add(table.num_rows)
            return links(table)

        return tile_links

    monkeypatch.setattr(ngram_join, "_tile_links", counted)
    monkeypatch.setattr(ngram_join, "TILE_TEXTS", 16)
    texts = [range(i, i + 60) if chain else [*range(60), 1000 + i] for i in range(n)]
    rows = [(i, " ".join(f"w{w}" for w in text)) for i, text in enumerate(texts)]
    rows += [(n + i, " ".join(f"w{w}" for w in range(10 * i, 10 * i + 45))) for i in range(5)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1, percent=85).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute_components(rows, 1, 85)
    if not chain:
        assert n <= sent.value <= 4 * n


def test_texts_that_meet_by_chance_are_not_compared(spark, monkeypatch):
    # Made-up texts of twelve words, each two of them with one word in common.
    texts = [[] for _ in range(13)]
    for i, j in itertools.combinations(range(13), 2):
        texts[i].append(f"w{i}-{j}")
        texts[j].append(f"w{i}-{j}")
    compared, verify = [], ngram_join._verified_links

    def counted(source, rows, candidates, *rest):
        compared.append(candidates.count())
        return verify(source, rows, candidates, *rest)

    monkeypatch.setattr(ngram_join, "_verified_links", counted)
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert all(r.component_id == r.id for r in near_duplicates(rows, width=1, percent=80).collect())
    assert compared == [0]


def test_one_document_of_each_group_stays(odd_docs):
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 8, 9, 10]


def test_near_duplicates_of_an_empty_table(odd_docs):
    assert near_duplicates(odd_docs.limit(0)).count() == 0
    assert keep_one_of_each(odd_docs.limit(0)).count() == 0


def test_line_runs(spark):
    rows = [
        (1, f"{LINE}\nhead\n{LINE} 2", "a", "r", 1),
        (2, f"own\n{LINE}\nhead\n{LINE} 2\nend", "a", "r", 2),  # the whole run of three lines goes
        (3, f"{LINE}\nhead", "a", "r", 3),  # nothing is left
        (4, "head\nown too", "a", "r", 4),  # too short to be a run
        (5, None, "a", "r", 5),
        (6, "", "a", "r", 6),
        (7, "\n".join(["same again"] * 9), "a", "r", 7),  # repeats itself
        (None, f"{LINE}\nlast", None, None, None),
        (8, "twice\nunique text", "a", "r", 8),
        (8, "twice\nunique text", "a", "r", 8),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    found = drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(
        [
            (1, f"{LINE}\nhead\n{LINE} 2"),
            (2, "own\nend"),
            (4, "head\nown too"),
            (5, None),
            (6, ""),
            (7, "same again"),
            (None, "last"),
            (8, "twice\nunique text"),
            (8, "twice\nunique text"),
        ],
        key=str,
    )
    assert drop_repeated_lines(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = [str(i).encode() for i in range(5000)] + [b""]
    known = PerfectHash(keys)
    assert known.find(keys) == list(range(len(keys)))
    assert sorted(known.index_at) == list(range(len(keys)))
    assert known.find([b"5000", b"x"]) == [-1, -1]
    assert PerfectHash([]).find([b"x"]) == [-1]


def test_ids_equal_the_tokenizer_and_decode_to_the_text(odd_docs, rank_file):
    tokens = read_ranks(rank_file)
    public = tiktoken.Encoding(
        "public", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )
    vocabulary = Vocabulary(odd_docs.sparkSession, rank_file)
    coded = encode_texts(odd_docs.withColumn("own", F.col("text")), vocabulary)
    assert coded.columns == ["doc_id", "source", "row", "size", "own", "ids"]
    for row in decode_ids(coded, vocabulary).collect():
        assert row.ids == public.encode_ordinary(row.own or "")
        assert bytes(row.decoded) == (row.own or "").encode()
    assert encode_texts(odd_docs.limit(0), vocabulary).count() == 0


def test_words_with_any_white_space_split_like_the_pattern(rank_file):
    tokens = read_ranks(rank_file)
    public = tiktoken.Encoding(
        "public", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )
    texts = [f"a {chr(c)} {chr(c)}b  {chr(c)}" for c in range(0x3100)] + ["a" * 3000, " " * 50 + "x "]
    ids, offsets = ByteBpe(tokens, PerfectHash(tokens)).encode(texts)
    got = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    assert got == [public.encode_ordinary(t) for t in texts]


def test_short_pieces_merge_together_and_like_long_ones(rank_file, monkeypatch):
    tokens = read_ranks(rank_file)
    bpe = ByteBpe(tokens, PerfectHash(tokens))
    draw = random.Random(5)
    pieces = {"".join(draw.choices("aeinrstéß…", k=draw.randint(1, 30))).encode()[:64] for _ in range(5000)}
    pieces |= {b"a" * n for n in range(1, 65)} | {bytes([b]) for b in range(256)}
    one_by_one = {p: bpe.merge(p) for p in pieces}
    monkeypatch.setattr(bpe, "merge", None)
    bpe.merge_all(pieces)
    assert bpe.merged == one_by_one


@pytest.mark.parametrize("as_bytes", [True, False])
def test_unigram_counts_equal_the_tokenizer(odd_docs, as_bytes):
    pieces, _ = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces += [("ab", -5.0), ("a", -2.0), ("b", -3.0)]
    pieces = list(dict(pieces).items())  # "ab" and "a", "b" now score the same
    byte_pieces = [(f"<0x{i:02X}>", pieces[0][1]) for i in range(256)] if as_bytes else []
    public = Tokenizer(models.Unigram([("<unk>", 0.0), *byte_pieces, *pieces], unk_id=0, byte_fallback=as_bytes))
    docs = odd_docs.where("length(text) < 1000 or text is null").withColumn("own", F.col("text"))
    counted = count_tokens(docs, pieces, as_bytes).collect()
    assert len(counted) == docs.count()
    for row in counted:
        marked = "▁" + row.own.replace(" ", "▁") if row.own else ""
        assert row.n_tokens == len(public.encode(marked, add_special_tokens=False).ids)


def test_a_worker_keeps_few_words_between_tasks(monkeypatch):
    tokens = [bytes([i]) for i in range(256)]
    vocabulary = SimpleNamespace(key=-1, shared=SimpleNamespace(value=(tokens, PerfectHash(tokens))))
    monkeypatch.setattr(byte_bpe, "KEPT_WORDS", 3)
    monkeypatch.setattr(byte_bpe, "_loaded", {})
    batch = pa.RecordBatch.from_pydict({"row": [1, 2], "text": ["a b c d e f g", "a b h"]})
    encode = byte_bpe._encode_batches(vocabulary)
    for _ in range(2):
        found = [row["ids"] for part in encode(iter([batch])) for row in part.to_pylist()]
        assert found == [list(b"a b c d e f g"), list(b"a b h")]
        assert list(byte_bpe._loaded[-1].words) == ["a", " b", " c"]


def test_a_full_memory_keeps_the_words_met_first(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_WORDS", 6)
    monkeypatch.setattr(byte_bpe, "KEPT_WORDS", 3)
    tokens = [bytes([i]) for i in range(256)]
    bpe = byte_bpe.ByteBpe(tokens, PerfectHash(tokens))
    for text in ("a b c d e", "b f g h", "a i j"):
        assert bpe.encode([text])[0].tolist() == list(text.encode())
        assert list(bpe.words)[:3] == ["a", " b", " c"] and len(bpe.words) <= 7


def test_shingles_of_few_texts_are_held_at_a_time(monkeypatch):
    held = []

    def counted(texts, width):
        held.append(len(texts))
        return shingle_sets(texts, width)

    monkeypatch.setattr(ngram_join, "shingle_sets", counted)
    n = 2000
    batch = pa.RecordBatch.from_pydict({"id": range(n), "text_key": range(n), "text": [near(i) for i in range(n)]})
    counts = [row for part in ngram_join._cell_counts(5)(iter([batch])) for row in part.to_pylist()]
    assert sum(row["hits"] for row in counts) == sum(len(shingles(near(i), 5)) for i in range(n))
    cells = np.zeros(1 << ngram_join.CELL_BITS, np.int32)
    rows = [row for part in ngram_join._prefixes(5, 80, cells)(iter([batch])) for row in part.to_pylist()]
    assert [row["id"] for row in rows] == list(range(n))
    assert sum(held) == 2 * n and max(held) <= 256
