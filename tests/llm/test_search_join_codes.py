"""Lexical search, the exact shingle join and vector codes against brute force. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from adpacer.llm import lexical_search, vector_codes
from adpacer.llm.lexical_search import search
from adpacer.llm.shingle_join import derived_overlaps, join_components
from adpacer.llm.set_links import counted_overlaps
from adpacer.llm.textkernels import text_slices, word_hashes, word_spans
from adpacer.llm.tokenization import CACHED_BYTES, WordEncoder, tokenizer_path, words
from adpacer.llm.vector_codes import compress_vectors, nearest_entries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, bucket string, size int, score string"


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    pool = ["".join(rng.choices("abcdeé9", k=rng.randint(1, 4))) for _ in range(60)]
    base = rng.choices(pool, k=150)
    found = [" ".join(base), " ".join(base).upper(), " ".join(base)]
    for edits in range(1, 12):
        for _ in range(4):
            copy = list(base)
            for at in rng.sample(range(150), edits):
                copy[at] = rng.choice(pool) + "x"
            found.append(" ".join(copy))
    passage = rng.choices(pool, k=60)
    found += [" ".join(rng.choices(pool, k=60) + passage) for _ in range(8)]
    found += [None, "", " \n", "one", "ONE", "-- ..", "one, two; three", "same " * 500, "x" * 200_000, "Ünï <b>cödé</b> a_b"]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "b", 1, "s") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 60)])
def test_shingle_join_equals_all_pairs(spark, docs, texts, width, percent):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(_lower(text))
        sets[i] = {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    low = {i: i for i in sets}
    pairs = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    odd = spark.createDataFrame([(0, texts[0], "b", 1, "s"), (None, texts[0], "b", 1, "s"), (None, "alone", "b", 1, "s")], SCHEMA)
    got = join_components(docs.union(odd), width, percent).collect()
    assert {tuple(r) for r in got if r.doc_id is not None} == {(i, len(sets[i]), low[i]) for i in sets}
    assert sorted((r.component_id for r in got if r.doc_id is None), key=str) == [0, None]
    assert join_components(docs.limit(0), width, percent).count() == 0


def test_derived_overlaps_equal_counted_ones():
    rng = np.random.default_rng(1)
    base = rng.choice(1000, 200, replace=False)

    def sets(count):
        rows = [np.unique(np.concatenate((rng.permutation(base)[:rng.integers(1, 200)], rng.integers(0, 1000, rng.integers(1, 50)))))
                for _ in range(count)]
        return np.arange(count), np.array([len(r) for r in rows]), np.concatenate(rows)

    queries, targets = sets(9), sets(30)
    assert (derived_overlaps(queries)(targets) == counted_overlaps(queries)(targets)).all()


def _best(texts, items, best=10):
    counts = {i: Counter(TERM.findall(_lower(t))) for i, t in texts.items()}
    n = sum(1 for c in counts.values() if c)
    total = sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    found = set()
    for item, text in items:
        scored = []
        for i, c in counts.items():
            m = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(TERM.findall(_lower(text))) if t in c)
            if score:
                scored.append((-score, i))
        found |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:best])}
    return found


@pytest.mark.parametrize("searched", [1 << 18, 20])
def test_search_equals_scoring_every_document(spark, docs, texts, searched, monkeypatch):
    monkeypatch.setattr(lexical_search, "SEARCHED_TERMS", searched)
    items = [(1, texts[4]), (2, "ONE two"), (3, " ".join(sorted({t for x in texts.values() for t in TERM.findall(x or "")})[:90])),
             (4, None), (5, "unheard"), (6, "a_b"), (7, texts[50])]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = search(docs, table)
    assert {tuple(r) for r in got.collect()} == _best(texts, items)
    assert search(docs.limit(0), table).count() == 0 and search(docs, table.limit(0)).count() == 0


def _coded(rows, entries, rounds):
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    cut = np.array([[math.floor(1024 * x) for x in v] for _, v in kept]).reshape(len(kept), 4, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    distance = lambda p: ((cut[:, p, None] - books[p]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for p in range(4):
            near = distance(p).argmin(axis=1)
            for k in set(near.tolist()):
                books[p, k] = cut[near == k, p].sum(axis=0) // (near == k).sum()
    codes = np.stack([distance(p).argmin(axis=1) for p in range(4)], axis=1)
    errors = sum(distance(p).min(axis=1) for p in range(4))
    return {i: (codes[n].tolist(), int(errors[n])) for n, (i, _) in enumerate(kept)}, books


def test_vector_codes_equal_full_distances(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [round(float(x), 1) for x in rng.normal(size=12)]) for i in range(300)]
    rows += [(300, None), (301, [None] + [0.0] * 11), (302, [math.nan] + [0.0] * 11), (303, [math.inf] + [0.0] * 11), (304, rows[0][1])]
    vectors = spark.createDataFrame([(i, v, "old") for i, v in rows], "vec_id long, embedding array<double>, code string").repartition(3)
    coded, books = compress_vectors(vectors, entries=16, rounds=3)
    want, want_books = _coded(rows, 16, 3)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want and (books == want_books).all()
    few, _ = compress_vectors(vectors.where("vec_id < 5"))
    assert [r.error for r in few.collect()] == [0] * 5
    assert compress_vectors(vectors.limit(0))[0].count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(vectors, parts=5)


def test_nearest_entries_of_large_components():
    parts = np.unique(np.random.default_rng(4).integers(-vector_codes.LARGEST, vector_codes.LARGEST, (600, 3)), axis=0)
    near, error = nearest_entries(parts, parts[::7])
    full = ((parts[:, None] - parts[None, ::7]) ** 2).sum(axis=2)
    assert (near == full.argmin(axis=1)).all() and (error == full.min(axis=1)).all()


def test_word_hashes_do_not_depend_on_where_a_word_lies():
    import pyarrow as pa

    long = "Wort" * 40_000
    for text in (f"a {long} b {long}", f"{'x ' * 32_700}{long} {long}"):
        _, _, body, offsets = next(text_slices(pa.array([text])))
        hashes = word_hashes(body, *word_spans(body, offsets)[:2])
        assert hashes[-1] == hashes[text.split().index(long)] != hashes[0]


def test_remembered_words_stay_within_their_bound():
    encode = WordEncoder(tokenizer_path("word_bpe_49k.json"))
    text = "中文文本".encode() * 400_000  # made-up text without spaces
    assert len(encode.ids(words(text + b" end"))) > 400_000
    assert len(encode.ids([b"end", b"end"])) == 2 * len(encode.ids([b"end"]))
    assert encode.held + encode.flat.nbytes < CACHED_BYTES and set(encode.place) == {b"end"}


def test_words_before_any_mark_are_remembered_once():
    marks = [m.encode() for m in "!\"#$%&'()*+,-./:;?@"]
    assert {words(b"Word" + m * 3)[0] for m in marks} == {b"word"}
    encode = WordEncoder(tokenizer_path("word_bpe_49k.json"))
    for m in marks:
        text = b"Word" + m * 3 + b"s " + m + b"it" + m + b"s" + m + b"\xcc\xb8 x<|endoftext|>" + m
        assert encode.ids(words(text)).tolist() == encode.tokenizer.encode(text.decode(), add_special_tokens=False).ids


def test_the_first_words_stay_when_the_bound_is_reached(monkeypatch):
    monkeypatch.setattr("adpacer.llm.tokenization.CACHED_BYTES", 100_000)
    encode = WordEncoder(tokenizer_path("word_bpe_49k.json"))
    first = [b"the", b"packing", b"of"]
    want = encode.ids(first).tolist()
    for n in range(60):
        made_up = [f"w{n}x{k}".encode() for k in range(50)]
        assert encode.ids(made_up).tolist() == encode.tokenizer.encode(b" ".join(made_up).decode(), add_special_tokens=False).ids
        assert set(first) <= set(encode.place) and encode.ids(first).tolist() == want
    assert len(encode.place) < 1000
