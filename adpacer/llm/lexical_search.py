"""Ranked lexical search: the best documents for each of many queries, in two scans of the documents.

The first scan counts documents, terms and the documents that hold each query
term.  The second one ranks.  Within a block of documents, each query groups
the documents by the set of its terms that they hold, its presence mask.  All
documents of a mask share an upper bound of the score, so masks are evaluated
from the highest bound down, until the bound falls below the tenth best score
found so far.  Every task returns its own best documents per query, and these
few rows are ranked once more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpacer.llm.corpus import read_table, written
from adpacer.llm.textkernels import text_slices, word_hashes, word_spans

BEST = 10
#: Terms of the queries that are searched in one pair of scans; more queries take more scans.
SEARCHED_TERMS = 1 << 18
#: Bytes of terms: digits, letters and all characters beyond ASCII.
TERM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@dataclass
class Queries:
    """Queries as places in the sorted array ``terms`` of term hashes."""

    ids: list[int | None]
    terms: np.ndarray
    places: list[np.ndarray]


@dataclass
class Statistics:
    """What the scores need to know of all documents."""

    documents: int
    all_terms: int
    weights: np.ndarray


def _terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hash of every term of each text, in order."""
    for first, end, body, offsets in text_slices(texts):
        starts, ends, at = word_spans(body, offsets, TERM_BYTES)
        hashes = word_hashes(body, starts, ends)
        for row in range(end - first):
            yield hashes[at[row]:at[row + 1]]


def _query_blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of about ``SEARCHED_TERMS`` terms; rows of one id are one query."""
    found: dict[int | None, np.ndarray] = {}
    size, last = 0, None
    for row in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        if size >= SEARCHED_TERMS and row.item_id != last:
            yield _queries(found)
            found, size = {}, 0
        terms, last = np.unique(next(_terms(pa.array([row.text], pa.string())))), row.item_id
        found[last] = np.union1d(found[last], terms) if last in found else terms
        size += len(terms)
    if found:
        yield _queries(found)


def _queries(found: dict[int | None, np.ndarray]) -> Queries:
    terms = np.unique(np.concatenate(list(found.values())))
    return Queries(list(found), terms, [np.searchsorted(terms, t) for t in found.values()])


@dataclass
class Postings:
    """Which of a block's documents hold each query term and how often, ordered by term, then document."""

    lengths: np.ndarray
    first: np.ndarray
    documents: np.ndarray
    counts: np.ndarray


def _postings(texts: pa.Array, terms: np.ndarray) -> Postings:
    lengths, parts, counts = np.zeros(len(texts), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row, hashes in enumerate(_terms(texts)):
        lengths[row] = len(hashes)
        place = np.searchsorted(terms, hashes)
        place[place == len(terms)] = 0
        known, often = np.unique(place[terms[place] == hashes] if len(terms) else place[:0], return_counts=True)
        parts.append(known * len(texts) + row)
        counts.append(often)
    keys = np.concatenate(parts)
    order = np.argsort(keys, kind="stable")
    of, documents = np.divmod(keys[order], max(len(texts), 1))
    return Postings(lengths, np.searchsorted(of, np.arange(len(terms) + 1)), documents, np.concatenate(counts)[order])


def _statistics(docs: DataFrame, terms: np.ndarray) -> Statistics:
    """Counts over all ``docs``; only one row per query term reaches the Spark driver."""
    size = len(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            postings = _postings(batch.column(0), terms)
            total[:size] += np.diff(postings.first)
            total[size:] += (postings.lengths > 0).sum(), postings.lengths.sum()
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])

    found = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size + 2, np.int64)
    total[found["term"].to_numpy()] = found["n"].to_numpy()
    held_by, (documents, all_terms) = total[:size].tolist(), total[size:].tolist()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held_by]
    return Statistics(documents, all_terms, np.array(weights, np.int64))


def _impacts(postings: Postings, known: Statistics) -> np.ndarray:
    """What each posting adds to the score of its document."""
    m = np.array([10 + 90 * n * known.documents // known.all_terms if n else 0 for n in postings.lengths.tolist()], np.int64)
    weight = np.repeat(known.weights, np.diff(postings.first))
    return weight * (1_000_000_000 * postings.counts // (1000 * postings.counts + 8 * m[postings.documents]))


class _Ranking:
    """One query's best documents so far: highest score first, then smallest id."""

    def __init__(self, best: int):
        self.best = best
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score below which no document can enter."""
        return int(self.scores[-1]) if len(self.scores) == self.best else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        order = np.lexsort((ids, -scores))[:self.best]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]


def _rank_block(ranking: _Ranking, query: np.ndarray, postings: Postings, impacts: np.ndarray, highest: np.ndarray,
                ids: np.ndarray) -> None:
    """Add the block's best documents for one query to its ranking."""
    lists = [slice(postings.first[t], postings.first[t + 1]) for t in query.tolist()]
    masks = np.zeros((len(query) + 63 >> 6, len(ids)), np.uint64)
    for bit, held in enumerate(lists):
        masks[bit >> 6, postings.documents[held]] |= np.uint64(1 << (bit & 63))
    matched = np.flatnonzero(masks.any(axis=0))
    if not len(matched):
        return
    order = matched[np.lexsort(masks[:, matched])]
    groups = np.flatnonzero(np.concatenate(([True], (masks[:, order[1:]] != masks[:, order[:-1]]).any(axis=0))))
    bounds = np.zeros(len(groups), np.int64)
    for bit, term in enumerate(query.tolist()):
        bounds += highest[term] * (masks[bit >> 6, order[groups]] >> np.uint64(bit & 63) & np.uint64(1)).astype(np.int64)
    ends = np.append(groups[1:], len(order))
    by_bound = np.argsort(-bounds, kind="stable")
    at, step = 0, 2 * ranking.best
    while at < len(by_bound) and bounds[by_bound[at]] >= ranking.least():
        some = by_bound[at:at + step]
        some = some[bounds[some] >= ranking.least()]
        rows = np.sort(np.concatenate([order[groups[g]:ends[g]] for g in some.tolist()]))
        scores = np.zeros(len(rows), np.int64)
        for held in lists:
            documents = postings.documents[held]
            if len(documents):
                place = np.minimum(np.searchsorted(documents, rows), len(documents) - 1)
                scores += np.where(documents[place] == rows, impacts[held][place], 0)
        ranking.add(scores, ids[rows])
        at, step = at + step, 2 * step


def _ranked(docs: DataFrame, queries: Queries, known: Statistics, best: int) -> DataFrame:
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [_Ranking(best) for _ in queries.ids]
        for batch in batches:
            postings = _postings(batch.column(1), queries.terms)
            impacts, highest = _impacts(postings, known), np.zeros(len(queries.terms), np.int64)
            held = np.flatnonzero(np.diff(postings.first))
            if len(held):
                highest[held] = np.maximum.reduceat(impacts, postings.first[held])
            ids = batch.column(0).to_numpy()
            for ranking, query in zip(rankings, queries.places, strict=True):
                _rank_block(ranking, query, postings, impacts, highest, ids)
        sizes = [len(r.ids) for r in rankings]
        yield pa.RecordBatch.from_arrays(
            [pa.array(queries.ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
             pa.array(np.concatenate([r.ids for r in rankings])), pa.array(np.concatenate([r.scores for r in rankings]))],
            names=["item_id", "doc_id", "score"])

    return docs.mapInArrow(rank, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents of ``docs`` for each query of ``items``.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns
    are ignored.  A score is the sum over the query's distinct terms of a
    weight that falls with the number of documents holding the term, times a
    share that grows with the term's count in the document and falls with the
    document's length.  Equal scores rank by ascending doc_id.  Documents
    without a term in common aren't returned, so a query without terms has no
    rows.  Rows without doc_id are left out, repeated rows count and rank once
    each, and queries of one item_id, also of none, are one query.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    found = None
    for queries in _query_blocks(items):
        known = _statistics(docs, queries.terms)
        top = written(_ranked(docs, queries, known, best), "best-documents")
        found = top if found is None else found.union(top)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-scoring documents for each benchmark item."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
