"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpacer.llm import mixing
from adpacer.llm import repeated_passages as repeated_passages_module
from adpacer.llm.components import connected_components
from adpacer.llm.corpus import written
from adpacer.llm.exact_duplicates import drop_exact_duplicates, duplicate_groups
from adpacer.llm.fingerprints import anchors, likeness
from adpacer.llm.languages import identify, train_text_model
from adpacer.llm.mixing import cycled_weights, mix_plan, mixed_documents, source_targets
from adpacer.llm.near_duplicates import keep_one_of_each_group, near_duplicate_components
from adpacer.llm.packing import pack
from adpacer.llm.personal_data import exact_spans, find_spans
from adpacer.llm.quality import keep_good_documents, score_documents, train
from adpacer.llm.repeated_passages import repeated_passages
from adpacer.llm.token_counts import token_counts
from adpacer.llm.tokenization import WordEncoder, encoder, spaced_words, tokenizer_path, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row long, page int"


def _prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, exact and near copies, shared passages, and odd rows, with extra columns named like internal ones."""
    rng = random.Random(5)
    base = _prose(rng, 120)
    texts = [" ".join(base)] * 3
    for _ in range(25):  # near copies with a few changed words
        words = list(base)
        for at in rng.sample(range(120), rng.randint(1, 9)):
            words[at] = "changed" + str(rng.random())
        texts.append(" ".join(words))
    passage = _prose(rng, 70)
    texts += [" ".join(_prose(rng, 40) + passage + _prose(rng, 40)) for _ in range(4)]
    texts += [" ".join(_prose(rng, rng.randint(1, 200))) for _ in range(20)]
    texts += [None, "", " \n ", "one", "ONE", "two words", "same same same " * 30, "é" * 50, "x" * 9000, "a b  c\n\n d <|endoftext|> e"]
    rows = [(i, t, "en", ("a", "b", "c", None)[i % 4], 0, "k", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, "a", 0, "k", 1, 2)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}


def test_near_duplicates_equal_brute_force(docs, empty):
    sets = {}
    for i, text in _texts(docs).items():
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} if len(w) >= 4 else {tuple(w)} if w else set()
    low = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low[a] = low[b] = min(low[a], low[b])
    got = [r for r in near_duplicate_components(docs).collect() if r.doc_id is not None]
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), low[i], low[i] == i) for i, s in sets.items()}
    kept = keep_one_of_each_group(docs, 4)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if low[i] == i} | {None}
    assert near_duplicate_components(empty).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 99), (5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_exact_duplicates(docs, empty):
    texts = _texts(docs)
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t, []).append(i)
    got = {r.doc_id: (r.keep_id, r.kept) for r in duplicate_groups(docs).collect() if r.doc_id is not None}
    assert got == {i: (max(groups[t]), max(groups[t]) == i) for i, t in texts.items()}
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({*groups, "no id"})
    assert duplicate_groups(empty).count() == 0 and drop_exact_duplicates(empty).count() == 0


def test_token_counts_of_whole_and_chunked_texts(docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    want = {i: len(whole.encode(t, add_special_tokens=False).ids) for i, t in _texts(docs).items()}
    for chunk, overlap in ((1 << 15, 256), (100, 4)):
        got = {r.doc_id: r.n_tokens for r in token_counts(docs, path, chunk, overlap).collect() if r.doc_id is not None}
        assert got == want
    assert token_counts(empty, path).count() == 0


def test_new_words_of_many_texts_are_encoded_together(monkeypatch):
    """Made-up texts; one letter in them becomes two words, and one text is longer than a group."""
    encode, calls = WordEncoder(tokenizer_path("word_bpe_49k.json")), []
    encode_texts = encode._ids
    monkeypatch.setattr(encode, "_ids", lambda texts: calls.append(len(texts)) or encode_texts(texts))
    letters = "abcdefghij"
    plain = [" ".join(a + b + c for c in letters) for a in letters for b in letters]
    for texts in (plain, ["", "\u0130stanbul now", "don't, 12 \u0958x", "", "long " * 60_000 + "end", "last"]):
        got = list(encode.ids_of_texts([text.encode() for text in texts], words))
        assert [ids.tolist() for ids in got] == [encode.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        if texts is plain:
            assert sum(calls) == 1


@pytest.mark.parametrize(("name", "split"), [("word_bpe_49k.json", words), ("byte_bpe_50k.json", spaced_words)])
def test_remembered_words_encode_as_the_whole_text(name, split):
    """Made-up texts of characters that fold, compose, separate words or form special tokens."""
    encode, rng = encoder(tokenizer_path(name)), random.Random(5)
    parts = ["a", "B", "I", "K", "s", "T", "1", "'", "'s", "'LL", ".", ",", ";", "...", " ", " ", "\n", "\x0b", "\x1c", "\x85",
             "\u0307", "\u0301", "\u0338", "\u0130", "\u03a3", "\u212a", "\u017f", "\u4e2d", "<", "<|", "|>", "<|endoftext|>",
             "<|ENDOFTEXT|>"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        whole = encode.tokenizer.encode(text, add_special_tokens=False).ids
        assert encode.ids(split(text.encode())).tolist() == whole, text


def test_packing_is_an_exact_round_trip(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    unique = docs.dropDuplicates(["doc_id"])
    rows = pack(unique, path, 256).toPandas()
    for i, text in _texts(docs).items():
        ids = [*whole.encode(text, add_special_tokens=False).ids, 2]
        at = 0
        for r in rows[rows.doc_id == i].sort_values("start").itertuples():
            part = b"".join(x.to_bytes(4, "little") for x in ids[r.start:r.start + r.length])
            assert r.start == at and r.ids_crc32 == zlib.crc32(part) and r.doc_tokens == len(ids)
            at += r.length
        assert at == len(ids)
    filled = rows.sort_values("offset").groupby("sequence_id")
    assert ((filled.length.cumsum() - rows.length).sort_index() == rows.offset.sort_index()).all()
    assert filled.length.sum().max() <= 256 and len(filled) * 256 < 1.1 * rows.length.sum() + 512
    assert pack(empty, path).count() == 0


def test_mix_meets_targets_and_repeats_rows(docs, empty, spark):
    plan = mix_plan(docs).toPandas()
    for _, rows in plan.groupby("source", dropna=False):
        assert abs((rows["size"] * rows.copies).sum() - rows.target.iloc[0]) <= 0.1 * rows.target.iloc[0] + 20
    assert plan.copies.max() <= 3
    again = mix_plan(docs.repartition(7)).toPandas()
    assert sorted(plan[["key", "copies"]].values.tolist()) == sorted(again[["key", "copies"]].values.tolist())
    assert mixed_documents(docs).count() == plan.copies.sum()
    assert mix_plan(empty).count() == 0 and mixed_documents(empty).columns == empty.columns
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    targets = {r.source: r.target for r in source_targets(cycled_weights(sizes)).collect()}
    assert targets["a"] == 30 and abs(sum(targets.values()) - 2010) < 1e-6 and abs(targets["b"] - 2 * targets["c"]) < 1e-6


@pytest.mark.parametrize("group_rows", [4096, 60])
def test_small_and_large_sources_offset_their_last_fraction(spark, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    small = [(i, "small", 20_000 if i == 0 else 300, 0.5) for i in range(51)]
    large = [(i, "large", 20_000 if i == 100 else 300, 0.5) for i in range(100, 400)]
    units = spark.createDataFrame(small + large, "key long, source string, words long, copies double")
    copies = {r.key: r.copies for r in mixing.whole_copies(units).collect()}
    assert len(copies) == len(small + large)
    for rows, nearest in ((small, 2500), (large, 300)):  # 50 short documents have 2500 words less than half of all
        assert abs(sum(words * (copies[key] - 0.5) for key, _, words, _ in rows)) <= nearest


def test_short_and_unspaced_texts_keep_anchors(spark):
    rng = random.Random(2)
    han = "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(80))
    code = "".join(rng.choices("0123456789abcdef", k=400))
    texts = [" ".join(_prose(rng, n)) for n in (6, 8, 10, 12, 15)] + [han, han[:16], code]
    rows = [(t, t[:len(t) - len(t) // 4] + "ZYX" * (len(t) // 12), "".join(rng.sample(t, len(t)))) for t in texts]
    found = spark.createDataFrame(rows, "text string, edited string, other string").select(
        likeness(anchors(F.col("text")), anchors(F.col("edited"))).alias("near"),
        likeness(anchors(F.col("text")), anchors(F.col("other"))).alias("far")).collect()
    assert all(r.near > 0.2 and r.far < 0.1 for r in found), found


def test_anchors_survive_edits_elsewhere(docs):
    pairs = docs.select(anchors(F.col("text")).alias("a"), anchors(F.concat(F.coalesce("text", F.lit("")), F.lit(" more"))).alias("b"), "text")
    for r in pairs.select("*", likeness(F.col("a"), F.col("a")).alias("same"), likeness(F.col("a"), F.col("b")).alias("near")).collect():
        assert r.same == 1 and 0 <= r.near <= 1
        if r.text and len(set(r.text.split())) > 60:
            assert r.near > 0.7


def test_personal_data(docs, empty):
    text = "x.y@mail.example.com 10.0.0.256 10.0.0.1; 4111 1111 1111 1111, +1 (203) 555-1234 a@b a@b.c-d"
    assert [(k, text[a:b]) for k, a, b in exact_spans(text)] == [
        ("email", "x.y@mail.example.com"), ("email", "a@b.c-d"), ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (203) 555-1234")]
    assert find_spans(docs).count() == docs.count() and find_spans(empty).count() == 0


def test_repeated_passages(docs, empty):
    found = {(r.doc_id, r.source_id) for r in repeated_passages(docs).collect()}
    assert {(29, 28), (30, 28), (31, 28)} <= found and {(1, 0), (2, 0)} <= found
    assert not {i for pair in found for i in pair} & set(range(32, 52))
    assert repeated_passages(empty).count() == 0


def _covered(found, doc_id: int, source_id: int | None = None) -> set[int]:
    return {i for r in found if r.doc_id == doc_id and source_id in (None, r.source_id) for i in range(r.start_word, r.end_word)}


def test_only_shared_words_are_kept_on_disk(spark, monkeypatch):
    """Made-up documents without a common word."""
    kept = {}

    def counted(rows, name):
        kept[name] = rows.count()
        return written(rows, name)

    monkeypatch.setattr(repeated_passages_module, "written", counted)
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(80))) for i in range(4)]
    assert repeated_passages_module.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    assert kept and set(kept.values()) == {0}


def test_passages_whose_parts_stand_in_earlier_documents(spark):
    rng = random.Random(8)
    passage = _prose(rng, 60)
    parts = [passage[:30], passage[30:], passage, passage]
    texts = [(i, " ".join(_prose(rng, 40) + part + _prose(rng, 40))) for i, part in enumerate(parts)]
    found = repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert _covered(found, 3, 2) >= set(range(40, 100))
    assert {r.doc_id for r in found} == {3}


def test_edited_passages_whose_parts_stand_in_earlier_documents(spark):
    rng = random.Random(8)
    texts, wanted = [], set()
    for k in range(20):
        passage = _prose(rng, 90)
        edited = [f"{w}x" if i % 15 == 7 else w for i, w in enumerate(passage)]
        parts = [passage[i:i + 30] for i in (0, 30, 60)]
        texts += [(10 * k + i, " ".join(_prose(rng, 40) + part + _prose(rng, 40))) for i, part in enumerate([*parts, passage, edited])]
        wanted.add((10 * k + 4, 10 * k + 3))
    found = repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_id) for r in found} == wanted


@pytest.mark.parametrize("step", [6, 8, 12, 20])
def test_passages_with_evenly_spread_changes(spark, step):
    rng = random.Random(step)
    texts = []
    for k in range(40):
        passage = _prose(rng, 120)
        edited = [f"{w}x" if i % step == 3 else w for i, w in enumerate(passage)]
        texts += [(2 * k + i, " ".join(_prose(rng, 40) + part + _prose(rng, 40))) for i, part in enumerate([passage, edited])]
    found = repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    pairs = {(r.doc_id, r.source_id) for r in found}
    assert pairs <= {(2 * k + 1, 2 * k) for k in range(40)}
    assert len(pairs) >= 36


def test_every_copy_of_a_passage_in_a_document_is_found(spark):
    rng = random.Random(9)
    passage = _prose(rng, 70)
    changed = [w + "x" if i % 15 == 7 else w for i, w in enumerate(passage)]
    texts = [passage, changed + _prose(rng, 60) + changed, ["again"] * 60, ["again"] * 230]
    found = repeated_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert _covered(found, 1, 0) >= {*range(10, 60), *range(140, 190)}
    assert _covered(found, 3, 2) >= set(range(60))


def test_quality_learns_and_keeps_clean_documents(spark, docs, empty):
    rng = random.Random(3)
    rows = [(i, " ".join(w + ("###" if i % 3 == 0 else "") for w in _prose(rng, 60))) for i in range(600)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = made.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    assert {r.doc_id for r in keep_good_documents(made, labels).collect()} == {i for i in range(600) if i % 3}
    model = train(made, labels)
    assert score_documents(docs, model).where("quality_score between 0 and 1").count() == docs.count()
    assert score_documents(empty, train(empty, labels)).count() == 0


def test_page_languages(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog of that house " * 9, "en"), (2, "der hund und die katze in dem haus " * 9, "de"),
                                  (3, None, "fr"), (4, "x", None)], "doc_id long, text string, lang string")
    languages, model = train_text_model(docs)
    page = "<html lang=en><script>der und die</script><p>{}</p>"
    pages = spark.createDataFrame([(1, "http://a.example.com/x", page.format("the dog and that cat of the house")),
                                   (2, "http://b.example.de/x", "<p>und der hund in dem haus der katze</p>"), (3, None, None)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r for r in identify(pages, languages, model).collect()}
    assert (got[1].lang, got[2].lang, len(got)) == ("en", "de", 3)
    assert identify(pages, [], model).where("lang is null").count() == 3


def test_long_text_outweighs_declaration_and_host(spark):
    english, german = "the cat and the dog of that house ", "der hund und die katze in dem haus "
    docs = spark.createDataFrame([(1, english * 9, "en"), (2, german * 9, "de")], "doc_id long, text string, lang string")
    pages = [(i, "http://a.example.com/x", f"<html lang=en><p>{english * 9}</p>") for i in range(3000)]
    pages.append((3000, "http://a.example.com/x", f"<html lang=en><p>{german * 40}</p>"))
    got = identify(spark.createDataFrame(pages, "page_id long, url string, html string"), *train_text_model(docs))
    assert {r.lang for r in got.where("page_id = 3000").collect()} == {"de"}
    assert got.where("lang = 'en'").count() == 3000


def test_pipeline_keeps_and_packs(spark):
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    kept = spark.read.parquet(f"{root}/documents.parquet")
    columns = kept.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, root)
        assert kept.columns == columns, name
    assert corpus_pipeline.run(spark, root).agg(F.sum("length")).first()[0] > 0
