"""The language of web pages, from text, markup and address evidence combined by Bayes' rule.

Four sources of evidence are multiplied for each page:

* how likely its visible text is in each language (byte-trigram model),
* how often pages in that language declare what this page declares in its
  ``lang`` attribute,
* how common the language is on the page's host, where hosts with few pages
  lean on their address suffix, and rare suffixes on the whole crawl.

Declarations and priors are counted over all pages by grouped aggregation.
A page's own vote is left out of its host's prior.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from adpacer.llm.corpus import BROADCAST_ROWS, read_table, written
from adpacer.llm.textkernels import mix64, text_slices
from adpacer.operators.joins import bounded_broadcast

TRIGRAM_BITS = 14
#: The text model is fitted on about this many labelled documents per language.
TRAINING_DOCUMENTS = 2000
#: Trigrams of one text depend on each other: n of them count as much as ``TEXT_WEIGHT * n ** TEXT_GROWTH`` independent ones.
TEXT_WEIGHT, TEXT_GROWTH = 1.0, 0.6
#: Pages' worth of weight that a suffix's share has for its hosts, and the crawl's share for a suffix.
HOST_STRENGTH, SUFFIX_STRENGTH = 5.0, 20.0

_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|nav|head|noscript)\b.*?</\1\s*>|<[^>]*>", re.S | re.I)


def visible_text(page: str) -> str:
    """The text a reader sees, without navigation, scripts, styles and comments."""
    return html.unescape(_HIDDEN.sub(" ", page))


def _trigrams(body: np.ndarray) -> np.ndarray:
    lower = np.where((body >= 65) & (body <= 90), body + 32, body).astype(np.uint64)
    lower[lower < 65] = 32
    codes = lower[:-2] * np.uint64(65536) + lower[1:-1] * np.uint64(256) + lower[2:]
    return (mix64(codes) >> np.uint64(64 - TRIGRAM_BITS)).astype(np.int64)


def train_text_model(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages in order and the log-probability of each trigram in each, from ``docs`` (doc_id, text, lang)."""
    known = docs.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    sample = (known.join(F.broadcast(sizes), "lang")  # one row per language
              .where(F.pmod(F.xxhash64("doc_id"), F.col("n")) < per_language).select("lang", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[str, np.ndarray] = {}
            names = batch.column(0).to_pylist()
            for first, end, body, offsets in text_slices(batch.column(1)):
                for row in range(first, end):
                    grams = _trigrams(body[offsets[row - first]:offsets[row - first + 1]])
                    mine = totals.setdefault(names[row], np.zeros(1 << TRIGRAM_BITS, np.int64))
                    mine += np.bincount(grams, minlength=len(mine))
            for name, mine in totals.items():
                seen = np.flatnonzero(mine)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(mine[seen])],
                    names=["lang", "gram", "n"])

    rows = (sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram")
            .agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(rows["lang"]))
    table = np.full((len(languages), 1 << TRIGRAM_BITS), 0.5)
    table[rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=int), rows["gram"]] += rows["n"]
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def _text_scores(pages: DataFrame, model: np.ndarray) -> DataFrame:
    """``pages`` (page_id, html, ...) with ``html`` replaced by ``scores``: one log-likelihood per language."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((len(batch), len(model)))
            for row, page in enumerate(batch.column(0)):
                body = np.frombuffer(visible_text(page.as_py() or "").encode("utf-8", "replace"), np.uint8)
                if len(body) > 2:
                    grams = _trigrams(body)
                    total = TEXT_WEIGHT * len(grams) ** TEXT_GROWTH * model[:, grams].mean(axis=1)
                    out[row] = total - total.max()
            lists = pa.ListArray.from_arrays(np.arange(0, out.size + 1, len(model), dtype=np.int32), pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], lists], names=[*batch.schema.names[1:], "scores"])

    rest = [c for c in pages.columns if c != "html"]
    return pages.select("html", *rest).mapInArrow(score, pages.select(*rest).schema.add("scores", ArrayType(DoubleType())))


def _normalised(logs: list[Column]) -> list[Column]:
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    shares = [F.exp(x - top) for x in logs]
    total = reduce(Column.__add__, shares)
    return [x / total for x in shares]


def identify(pages: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """(page_id, host, declared, lang, confidence, text_lang) per row of ``pages`` (page_id, url, html, ...).

    ``lang`` is null only where no language is known at all.  A page without
    text is judged by its declaration and host.  Null addresses share one
    prior.  Repeated rows are judged alike.
    """
    if not languages:
        none = F.lit(None).cast("string")
        return pages.select("page_id", none.alias("host"), none.alias("declared"), none.alias("lang"),
                            F.lit(0.0).alias("confidence"), none.alias("text_lang"))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]{2,3})", 1))
    facts = pages.select("page_id", "html", host.alias("host"), declared.alias("declared"))
    scored = written(_text_scores(facts, model), "text-scores")

    place = range(len(languages))
    names = F.array(*map(F.lit, languages))
    share = [F.col(f"p{i}") for i in place]
    by_text = _normalised([F.get("scores", i) for i in place])
    voted = scored.withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1)).select(
        "*", *[p.alias(f"p{i}") for i, p in enumerate(by_text)])

    def counted(key: str | None, prefix: str) -> DataFrame:
        groups = voted.groupBy(key) if key else voted.groupBy()
        return groups.agg(*[F.sum(p).alias(f"{prefix}{i}") for i, p in enumerate(share)])

    total = counted(None, "g").first()
    seen = [float(total[i] or 0.0) for i in place]
    crawl = [(x + 1) / (sum(seen) + len(seen)) for x in seen]
    fused = voted
    for key, prefix in (("declared", "d"), ("suffix", "s"), ("host", "h")):
        fused = fused.join(bounded_broadcast(counted(key, prefix), BROADCAST_ROWS), key)
    number = lambda prefix: reduce(Column.__add__, [F.col(f"{prefix}{i}") for i in place])
    logs = []
    for i in place:
        suffix = (F.col(f"s{i}") + SUFFIX_STRENGTH * crawl[i]) / (number("s") + SUFFIX_STRENGTH)
        others = F.greatest(F.col(f"h{i}") - F.col(f"p{i}"), F.lit(0.0))
        prior = (others + HOST_STRENGTH * suffix) / (F.greatest(number("h") - 1, F.lit(0.0)) + HOST_STRENGTH)
        says = (F.col(f"d{i}") + 0.5) / (seen[i] + 1)
        logs.append(F.get("scores", i) + F.log(says) + F.log(prior))
    best = lambda values: F.get(names, F.array_position(F.array(*values), F.greatest(*values) if len(values) > 1 else values[0]).cast("int") - 1)
    fused = fused.select("page_id", "host", F.nullif("declared", F.lit("")).alias("declared"), best(share).alias("text_lang"),
                         *[p.alias(f"q{i}") for i, p in enumerate(_normalised(logs))])
    final = [F.col(f"q{i}") for i in place]
    return fused.select("page_id", "host", "declared", best(final).alias("lang"),
                        (F.greatest(*final) if len(final) > 1 else final[0]).alias("confidence"), "text_lang")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every page; the text model learns from the documents' languages."""
    languages, model = train_text_model(read_table(spark, root, "documents"))
    return identify(read_table(spark, root, "pages"), languages, model)
