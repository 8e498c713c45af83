"""Document quality from an additive model with pairwise interactions.

Each text is described by a dozen shares and rates of its words and
characters.  The model is a sum of one lookup table per feature and one per
chosen feature pair, so a score is a few table look-ups and additions, and
every table can be read and plotted.  The tables are learned by cyclic
boosting: round after round, a shallow tree is fitted to each feature's
bins in turn.

The model is fitted on a bounded sample of labelled documents.  Scoring
covers every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from adpacer.llm.corpus import read_table
from adpacer.llm.textkernels import text_slices, word_hashes, word_spans

FEATURES = ("log_words", "word_length", "letters", "capitals", "digits", "symbols", "odd_endings", "bare_marks",
            "distinct_words", "top_word", "stutter", "worst_capitals", "worst_symbols", "worst_marks")
#: Labelled documents the model is fitted on at most; a hash of doc_id picks them.
MAX_TRAINING_ROWS = 20_000
REJECT_BELOW = 0.3
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 150, 60, 0.15
SEGMENTS = 8


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; a text without words has all zeros."""
    out = np.zeros((len(texts), len(FEATURES)))
    for first, end, body, offsets in text_slices(texts):
        starts, ends, at = word_spans(body, offsets)
        if len(starts):
            out[first:end] = _slice_features(body, starts, ends, at)
    return out


def _slice_features(body: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    upper = (body >= 65) & (body <= 90)
    letter = upper | ((body >= 97) & (body <= 122)) | (body >= 128)
    digit = (body >= 48) & (body <= 57)
    plain = np.isin(body, np.frombuffer(b".,;:'\"-()?! \t\n\v\f\r", np.uint8))
    totals = [np.concatenate(([0], np.cumsum(x, dtype=np.int64))) for x in (upper, letter, digit, ~(letter | digit | plain))]
    per_word = np.stack([t[ends] - t[starts] for t in totals], axis=1).astype(float)
    last = body[ends - 1]
    odd_end = ~(letter | digit)[ends - 1] & ~np.isin(last, np.frombuffer(b".,;:'\")?", np.uint8))
    bare = per_word[:, 1] + per_word[:, 2] == 0
    hashes = word_hashes(body, starts, ends)
    stutter = np.concatenate(([False], hashes[1:] == hashes[:-1]))
    columns = np.column_stack((ends - starts, per_word, odd_end, bare, stutter)).astype(float)
    sums = np.concatenate((np.zeros((1, columns.shape[1])), np.cumsum(columns, axis=0)))

    counts = np.diff(at)
    out = np.zeros((len(counts), len(FEATURES)))
    full = np.flatnonzero(counts)
    length, capitals, letters, digits, symbols, endings, marks, stutters = (sums[at[1:]] - sums[at[:-1]])[full].T
    words = counts[full]
    out[full, :8] = np.column_stack((
        np.log1p(words), length / words, letters / length, capitals / np.maximum(letters, 1), digits / length,
        symbols / length, endings / words, marks / words))
    for row in full:
        seen = np.unique(hashes[at[row]:at[row + 1]], return_counts=True)[1]
        out[row, 8:10] = len(seen) / counts[row], seen.max() / counts[row]
    out[full, 10] = stutters / words
    cuts = at[:-1][full, None] + (words[:, None] * np.arange(SEGMENTS + 1)) // SEGMENTS
    part = sums[cuts[:, 1:]] - sums[cuts[:, :-1]]
    size = np.maximum(part, 1)
    out[full, 11] = (part[:, :, 1] / size[:, :, 2]).max(axis=1)
    out[full, 12] = (part[:, :, 4] / size[:, :, 0]).max(axis=1)
    out[full, 13] = (part[:, :, 6] / np.maximum(np.diff(cuts, axis=1), 1)).max(axis=1)
    return out


@dataclass
class AdditiveModel:
    """score = sigmoid(base + one value per feature bin + one value per bin of each pair)."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.base)
        for f, edges in enumerate(self.edges):
            total += self.tables[f][np.searchsorted(edges, features[:, f], side="right")]
        coarse = [np.searchsorted(edges, features[:, f], side="right") for f, edges in enumerate(self.pair_edges)]
        for (f, g), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[coarse[f] * PAIR_BINS + coarse[g]]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _tree(push: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The value per bin of a shallow tree over ordered bins, from their summed gradients and weights."""
    whole = np.full(len(push), push.sum() / (weight.sum() + 1.0))
    if depth == 0 or len(push) < 2:
        return whole
    left, lw = np.cumsum(push)[:-1], np.cumsum(weight)[:-1]
    right, rw = push.sum() - left, weight.sum() - lw
    gain = left ** 2 / (lw + 1) + right ** 2 / (rw + 1)
    cut = int(np.argmax(gain)) + 1
    if gain[cut - 1] <= push.sum() ** 2 / (weight.sum() + 1) + 1e-9:
        return whole
    return np.concatenate((_tree(push[:cut], weight[:cut], depth - 1), _tree(push[cut:], weight[cut:], depth - 1)))


def _grid_tree(push: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best two-by-two split of a pair's grid: its values and its gain."""
    best, value = 0.0, np.zeros(PAIR_BINS * PAIR_BINS)
    p, w = (x.reshape(PAIR_BINS, PAIR_BINS) for x in (push, weight))
    corner_p, corner_w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (p, w))
    for i in range(1, PAIR_BINS):
        for j in range(1, PAIR_BINS):
            four = []
            for c in (corner_p, corner_w):
                a, b, d = c[i, j], c[i, -1] - c[i, j], c[-1, j] - c[i, j]
                four.append(np.array([a, b, d, c[-1, -1] - a - b - d]))
            gain = (four[0] ** 2 / (four[1] + 1)).sum()
            if gain > best:
                best = gain
                v = four[0] / (four[1] + 1)
                grid = np.empty((PAIR_BINS, PAIR_BINS))
                grid[:i, :j], grid[:i, j:], grid[i:, :j], grid[i:, j:] = v
                value = grid.ravel()
    return value, best


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """The additive model of 0/1 ``labels``; with no rows or one class only, it is constant."""
    count = features.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    if not 0 < labels.sum() < len(labels):
        none = [np.zeros(0)] * count
        return AdditiveModel(base, none, np.zeros((count, 1)), none, [], np.zeros((0, 1)))
    edges = [_edges(features[:, f], BINS) for f in range(count)]
    bins = [np.searchsorted(e, features[:, f], side="right") for f, e in enumerate(edges)]
    tables, total = np.zeros((count, BINS)), np.full(len(labels), base)

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return (np.bincount(cells, labels - chance, size), np.bincount(cells, chance * (1 - chance), size))

    for _ in range(ROUNDS):
        for f in range(count):
            step = RATE * _tree(*sums(bins[f], BINS))
            tables[f] += step
            total += step[bins[f]]
    pair_edges = [_edges(features[:, f], PAIR_BINS) for f in range(count)]
    coarse = [np.searchsorted(e, features[:, f], side="right") for f, e in enumerate(pair_edges)]
    cells = {(f, g): coarse[f] * PAIR_BINS + coarse[g] for f, g in combinations(range(count), 2)}
    gains = {p: _grid_tree(*sums(c, PAIR_BINS ** 2))[1] for p, c in cells.items()}
    pairs = sorted(sorted(gains), key=gains.get, reverse=True)[:PAIRS]
    pair_tables = np.zeros((len(pairs), PAIR_BINS ** 2))
    for _ in range(PAIR_ROUNDS):
        for k, pair in enumerate(pairs):
            step = RATE * _grid_tree(*sums(cells[pair], PAIR_BINS ** 2))[0]
            pair_tables[k] += step
            total += step[cells[pair]]
    return AdditiveModel(base, edges, tables, pair_edges, pairs, pair_tables)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """A model of ``labels`` (doc_id, quality), fitted on at most ``max_rows`` documents outside the held-out fifth.

    Labels that are null or name no document are ignored.
    """
    sample = (labels.where("quality in (0, 1)").where(~held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(FEATURES)).cast(pa.list_(pa.float64())),
                 batch.column(1)], names=["features", "quality"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("quality").cast("int"))
            .mapInArrow(describe, "features array<double>, quality int").toPandas())
    features = np.array(rows["features"].tolist(), dtype=float).reshape(len(rows), len(FEATURES))
    order = np.lexsort(features.T)
    return fit(features[order], rows["quality"].to_numpy(dtype=float)[order])


def score_documents(docs: DataFrame, model: AdditiveModel, column: str = "quality_score") -> DataFrame:
    """``docs`` (text, ...) with a last column ``column``: a score from 0 to 1.

    Null and empty texts get the model's score for a text without words.
    An existing column of that name is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != column]
    rows = docs.select(F.struct(*kept).alias("row"))
    text = [c.lower() for c in kept].index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(text_features(batch.column(0).field(text)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["row", column])

    schema = StructType([*rows.schema.fields, StructField(column, DoubleType())])
    return rows.mapInArrow(score, schema).select(*[F.col("row")[c].alias(c) for c in kept], column)


def keep_good_documents(docs: DataFrame, labels: DataFrame, reject_below: float = REJECT_BELOW) -> DataFrame:
    """``docs`` without those scored below ``reject_below`` by a model of ``labels``."""
    column = "quality_score"
    while column in [c.lower() for c in docs.columns]:
        column += "_"
    scored = score_documents(docs, train(docs, labels), column)
    return scored.where(F.col(column) >= reject_below).select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; the model never sees held-out labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_documents(docs, train(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= REJECT_BELOW).cast("int").alias("predicted"))
