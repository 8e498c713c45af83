"""Passages that repeat across documents, also with small changes, by collinear chaining.

Sampled runs of words (seeds) are joined with the first place in the corpus
where each occurs.  The shared seeds of a document pair are chained in the
order both texts have them, at a cost for gaps; a Fenwick tree finds each
seed's best predecessor.  Chains are then aligned on the words themselves,
extended to where the texts part, and kept if long and similar enough.

A seed links every document with its first one only, so a passage shared by
n documents gives n - 1 links, not all pairs.  Parts of a passage may stand in
other documents before, which then draw its seeds away.  So two longer things
are joined with their first place too: pairs of seeds some way apart, which
survive small changes, and whole runs of the least passage length, wherever
seeds do not rule out that a run is shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpacer.llm.corpus import BROADCAST_ROWS, read_table, written
from adpacer.llm.textkernels import mix64, shingle_hashes, text_slices, word_hashes, word_spans
from adpacer.operators.joins import bounded_broadcast

SEED_WORDS, SEED_WINDOW = 4, 16
#: Every shingle with a hash below this is a seed, whatever stands around it: one in six.
SEED_BELOW = np.uint64((1 << 64) // 6)
#: Words from the first seed of a pair to the second, and how much that may differ in a copy.
PAIR_APART, PAIR_SHIFT = (16, 40), 8
#: Words that a passage may have on either side of its outermost seeds.
END_WORDS = 14
MIN_WORDS, MIN_IDENTITY = 50, 0.8
GAP_COST = 0.05
#: Words read on either side of a chain to extend it, and the step to which ranges are rounded so that they coincide.
MARGIN, RANGE_STEP = 32, 64
MATCHES_PER_TASK = 100_000


def _words(texts: pa.Array) -> Iterator[np.ndarray]:
    for first, end, body, offsets in text_slices(texts):
        starts, ends, at = word_spans(body, offsets)
        words = word_hashes(body, starts, ends)
        for row in range(end - first):
            yield words[at[row]:at[row + 1]]


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles below ``SEED_BELOW``, and the smallest of every ``SEED_WINDOW`` neighbouring ones, of each text.

    The first survive changes of the words around them; the second leave no long stretch without a seed.
    """
    for batch in batches:
        for at in range(0, len(batch), 2000):
            part = batch.slice(at, 2000)
            rows, seeds, places = [], [], []
            for row, words in enumerate(_words(part.column(1))):
                if len(words) < SEED_WORDS:
                    continue
                shingles = shingle_hashes(words, np.array([0, len(words)]), SEED_WORDS)[0]
                width = min(SEED_WINDOW, len(shingles))
                windows = np.lib.stride_tricks.sliding_window_view(shingles, width)
                taken = shingles < SEED_BELOW
                taken[np.argmin(windows, axis=1) + np.arange(len(windows))] = True
                chosen = np.flatnonzero(taken)
                again, numbered = _numbered(shingles[chosen], chosen)
                rows.append(np.full(len(chosen) + len(again), row))
                seeds += [shingles[chosen], numbered]
                places += [chosen, again]
            none = [np.zeros(0, np.int64)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(np.concatenate(none + rows))),
                 pa.array(np.concatenate([np.zeros(0, np.uint64), *seeds]).view(np.int64)),
                 pa.array(np.concatenate(none + places).astype(np.int32))], names=["doc_id", "seed", "place"])


def _numbered(seeds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, further seeds) where a seed follows itself closely: numbered, so that repeated lines match in step.

    Counting begins anew after ``MIN_WORDS`` words, so every copy of a passage has the same seeds.
    """
    order = np.argsort(seeds, kind="stable")
    ordered, at = seeds[order], places[order]
    starts = np.flatnonzero(np.concatenate(([True], (ordered[1:] != ordered[:-1]) | (np.diff(at) >= MIN_WORDS))))
    times = (np.arange(len(seeds)) - np.repeat(starts, np.diff(np.append(starts, len(seeds))))).astype(np.uint64)
    again = times > 0
    return at[again], mix64(ordered[again] + times[again])


def _spread(rows: np.ndarray, runs: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """Indices of the runs to keep: of equal ones that overlap, as in repeated lines, about one per ``width`` words."""
    order = np.lexsort((places, runs, rows))
    row, run, place = rows[order], runs[order], places[order]
    fresh = np.ones(len(order) + 1, bool)
    fresh[1:-1] = (row[1:] != row[:-1]) | (run[1:] != run[:-1]) | (np.diff(place) >= width)
    part = (place - place[fresh[:-1]][np.cumsum(fresh[:-1]) - 1]) // width
    return order[fresh[:-1] | fresh[1:] | (np.diff(part, prepend=-1) != 0)]


def _shared(rows: DataFrame, key: str, *places: str) -> DataFrame:
    """The rows whose ``key`` occurs in two documents at least, with the first of them and its ``places`` as ``at``.

    ``rows`` are sent to their key's task once and needn't be kept: there each key's first row is found and added.
    """
    same = Window.partitionBy(key)
    return (rows.select("*", F.min(F.struct("doc_id", *places)).over(same).alias("at"), F.max("doc_id").over(same).alias("high"))
            .where("at.doc_id < high").drop("high"))


def _seed_pairs(shared: DataFrame) -> DataFrame:
    """Matches (doc_id, place, source_id, source_place) of seed pairs, each with the first document that has both.

    The second seed is the smallest of those ``PAIR_APART`` words on, which most copies agree on.  Pairs that stand
    the same way in the first document of both seeds are left out: the seeds' own matches say as much.
    """
    ahead = Window.partitionBy("doc_id").orderBy("place").rangeBetween(*PAIR_APART)
    shift = (F.col("next.source_place") - F.col("source_place")) - (F.col("next.place") - F.col("place"))
    pairs = (
        shared.withColumn("next", F.min(F.struct("seed", "place", "source_id", "source_place")).over(ahead))
        .where("next is not null").where((F.col("source_id") != F.col("next.source_id")) | (F.abs(shift) > PAIR_SHIFT))
        .select("doc_id", F.xxhash64("seed", "next.seed").alias("pair"), "place", F.col("next.place").alias("next_place")))
    joined = _shared(pairs, "pair", "place", "next_place").where("doc_id > at.doc_id")
    ends = F.array(F.struct("place", F.col("at.place").alias("source_place")),
                   F.struct(F.col("next_place").alias("place"), F.col("at.next_place").alias("source_place")))
    return (joined.select("doc_id", F.col("at.doc_id").alias("source_id"), F.explode(ends).alias("end"))
            .select("doc_id", "end.place", "source_id", "end.source_place"))


def _whole_runs(texts: DataFrame, shared: DataFrame, width: int) -> DataFrame:
    """Matches (doc_id, place, source_id, source_place) along runs of ``width`` words, each with its first document.

    Any window of seeds has one, so a shared run has shared seeds at most ``SEED_WINDOW`` apart; only such
    stretches are hashed.
    """
    in_text = Window.partitionBy("doc_id").orderBy("place")
    apart = F.coalesce(F.col("place") - F.lag("place").over(in_text) > SEED_WINDOW, F.lit(True))
    stretches = (shared.select("doc_id", "place", apart.cast("int").alias("apart"))
                 .select("doc_id", "place", F.sum("apart").over(in_text).alias("stretch")).groupBy("doc_id", "stretch")
                 .agg(F.greatest(F.min("place") - SEED_WINDOW + 1, F.lit(0)).alias("low"),
                      (F.max("place") + SEED_WORDS + SEED_WINDOW - 1).alias("high"))
                 .where(F.col("high") - F.col("low") >= width)
                 .groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lows, parts = [], [], []
            for row, words in enumerate(_words(batch.column(1))):
                for r in batch.column(2)[row].as_py():
                    part = words[r["low"]:r["high"]]
                    if len(part) >= width:
                        rows.append(row)
                        lows.append(r["low"])
                        parts.append(part)
            if not parts:
                continue
            runs, first = shingle_hashes(np.concatenate(parts), np.cumsum([0, *map(len, parts)]), width)
            counts = np.diff(first)
            row = np.repeat(rows, counts)
            place = np.arange(len(runs)) + np.repeat(np.array(lows) - first[:-1], counts)
            kept = _spread(row, runs, place, width)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row[kept])), pa.array(runs[kept].view(np.int64)), pa.array(place[kept].astype(np.int32))],
                names=["doc_id", "run", "place"])

    runs = (texts.join(bounded_broadcast(stretches, BROADCAST_ROWS), "doc_id").select("doc_id", "text", "ranges")
            .mapInArrow(hashed, "doc_id long, run long, place int"))
    # Neighbouring runs of one offset overlap, so the words from the first to the last of them are all equal.
    joined = (_shared(runs, "run", "place").where("doc_id > at.doc_id")
              .groupBy("doc_id", F.col("at.doc_id").alias("source_id"), (F.col("at.place") - F.col("place")).alias("offset"),
                       F.floor(F.col("place") / width).alias("part"))
              .agg(F.min("place").alias("low"), (F.max("place") + width - SEED_WORDS).alias("high")))
    along = F.array_union(F.sequence("low", "high", F.lit(SEED_WINDOW)), F.array("high"))
    return (joined.select("doc_id", "source_id", "offset", F.explode(along).alias("place"))
            .select("doc_id", "place", "source_id", (F.col("place") + F.col("offset")).alias("source_place")))


def _chains(a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
    """Chains of matches (a ascending) that ascend in ``b`` too, best first; each match is in one chain at most."""
    ranks = np.searchsorted(np.unique(b), b) + 1
    size = int(ranks.max())
    tree_score, tree_match = [-1.0] * (size + 1), [-1] * (size + 1)
    score, previous, waiting = np.zeros(len(a)), np.full(len(a), -1), []
    cost = GAP_COST * (a + b)
    for i in range(len(a)):
        while waiting and a[waiting[0]] < a[i]:
            j = waiting.pop(0)
            value, at = score[j] + cost[j], int(ranks[j])
            while at <= size:
                if value > tree_score[at]:
                    tree_score[at], tree_match[at] = value, j
                at += at & -at
        best, match, at = -1.0, -1, int(ranks[i]) - 1
        while at:
            if tree_score[at] > best:
                best, match = tree_score[at], tree_match[at]
            at -= at & -at
        gain = best - cost[i]
        score[i] = SEED_WORDS + max(gain, 0.0)
        if gain > 0:
            previous[i] = match
        waiting.append(i)
    used = np.zeros(len(a), bool)
    for i in np.argsort(-score, kind="stable").tolist():
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = int(previous[i])
        if chain:
            yield np.array(chain[::-1])


def _chain_pairs(rows: pa.Table, min_words: int) -> pa.Table:
    """The chains of all document pairs in ``rows`` that may hold a passage of ``min_words``."""
    columns = [rows[c].to_numpy() for c in ("doc_id", "source_id", "place", "source_place")]
    order = np.lexsort(columns[::-1])
    doc, source, a, b = (c[order].astype(np.int64) for c in columns)
    fresh = np.ones(len(doc), bool)
    fresh[1:] = np.any([c[1:] != c[:-1] for c in (doc, source, a, b)], axis=0)
    doc, source, a, b = (c[fresh] for c in (doc, source, a, b))
    cuts = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (source[1:] != source[:-1]), [True])))
    found = []
    for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        for chain in _chains(a[low:high], b[low:high]):
            x, y = a[low:high][chain], b[low:high][chain]
            if x[-1] - x[0] + SEED_WORDS + 2 * END_WORDS >= min_words:
                found.append((doc[low], source[low], x, y))
    return pa.table({"doc_id": pa.array([f[0] for f in found], pa.int64()), "source_id": pa.array([f[1] for f in found], pa.int64()),
                     "places": pa.array([f[2] for f in found], pa.list_(pa.int64())),
                     "source_places": pa.array([f[3] for f in found], pa.list_(pa.int64()))})


def _extension(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """(words, equal words) by which to extend over ``a`` and ``b`` read outwards; a difference costs two matches."""
    n = min(len(a), len(b))
    equal = a[:n] == b[:n]
    worth = np.cumsum(np.where(equal, 1, -2))
    if not n or worth.max() <= 0:
        return 0, 0
    length = int(np.argmax(worth)) + 1
    return length, int(equal[:length].sum())


def _align(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[int, int, int, int, float]:
    """(start, end) in ``a`` and in ``b`` of the passage around the chain (x, y), and its share of equal words."""
    cuts = np.flatnonzero(np.diff(x - y)) + 1
    equal, end_a, end_b = 0, int(x[0]), int(y[0])
    for part in np.split(np.arange(len(x)), cuts):
        start_a, start_b = int(x[part[0]]), int(y[part[0]])
        overlap = max(end_a - start_a, end_b - start_b, 0)
        gap_a, gap_b = a[end_a:start_a], b[end_b:start_b]
        n = min(len(gap_a), len(gap_b))
        head = int(np.argmin(np.append(gap_a[:n] == gap_b[:n], False)))
        tail = int(np.argmin(np.append((gap_a[len(gap_a) - n:] == gap_b[len(gap_b) - n:])[::-1], False)))
        equal += min(head + tail, n)
        end_a, end_b = int(x[part[-1]]) + SEED_WORDS, int(y[part[-1]]) + SEED_WORDS
        equal += int((a[start_a + overlap:end_a] == b[start_b + overlap:end_b]).sum())
    before, more = _extension(a[:x[0]][::-1], b[:y[0]][::-1])
    after, last = _extension(a[end_a:], b[end_b:])
    low_a, low_b, high_a, high_b = int(x[0]) - before, int(y[0]) - before, end_a + after, end_b + after
    return low_a, high_a, low_b, high_b, (equal + more + last) / max(high_a - low_a, high_b - low_b)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, min_identity: float = MIN_IDENTITY) -> DataFrame:
    """Passages of ``docs`` (doc_id, text, ...) that also occur in a document with a smaller doc_id.

    Returns (doc_id, start_word, end_word, source_id, source_start,
    source_end, identity): word ranges, ends exclusive.  The first document
    with a passage appears as source only.  One word or line repeated in a row
    may be reported only as far as the source repeats it.  Words are compared without regard
    to A-Z case.  Null and short texts have no passages.  Rows without doc_id
    are left out; repeated rows with one doc_id count as one document.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    seeds = texts.mapInArrow(_seeds, "doc_id long, seed long, place int")
    shared = written(_shared(seeds, "seed", "place").select(
        "seed", "doc_id", "place", F.col("at.doc_id").alias("source_id"), F.col("at.place").alias("source_place")), "shared-seeds")
    runs = written(_whole_runs(texts, shared, max(min_words, SEED_WORDS)), "run-matches")
    pairs = written(_seed_pairs(shared), "pair-matches")
    matches = shared.where("doc_id > source_id").drop("seed").union(pairs).union(runs)
    tasks = 1 + matches.count() // MATCHES_PER_TASK

    def chain(rows: pa.Table) -> pa.Table:
        return _chain_pairs(rows.drop_columns(["task"]), min_words)

    chains = (matches.withColumn("task", F.pmod(F.xxhash64("doc_id", "source_id"), F.lit(tasks))).groupBy("task")
              .applyInArrow(chain, "doc_id long, source_id long, places array<long>, source_places array<long>"))
    ranged = written(_with_range(_with_range(chains, "places", ""), "source_places", "source_"), "chains")
    ranges = ranged.select("doc_id", "low", "high").union(ranged.select("source_id", "source_low", "source_high")).distinct()
    wanted = bounded_broadcast(ranges.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges")), BROADCAST_ROWS)
    slices = written(texts.join(wanted, "doc_id")
                     .select("doc_id", "text", "ranges").mapInArrow(_cut_words, "doc_id long, low long, high long, words array<long>"),
                     "passage-words")
    source = slices.select(F.col("doc_id").alias("source_id"), F.col("low").alias("source_low"),
                           F.col("high").alias("source_high"), F.col("words").alias("source_words"))
    both = ranged.join(slices, ["doc_id", "low", "high"]).join(source, ["source_id", "source_low", "source_high"]).select(
        "doc_id", "source_id", "low", "source_low", "places", "source_places", "words", "source_words")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(len(batch)):
                doc, other, low, source_low = (batch.column(k)[row].as_py() for k in range(4))
                x, y, a, b = (batch.column(k)[row].values.to_numpy() for k in range(4, 8))
                if x[-1] - low + SEED_WORDS > len(a) or y[-1] - source_low + SEED_WORDS > len(b):
                    continue  # a repeated row of the same doc_id with another text
                start, end, from_, to, identity = _align(a, b, x - low, y - source_low)
                if end - start >= min_words and identity >= min_identity:
                    out.append((doc, low + start, low + end, other, source_low + from_, source_low + to, identity))
            columns = list(zip(*out, strict=True)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.float64())],
                names=["doc_id", "start_word", "end_word", "source_id", "source_start", "source_end", "identity"])

    return both.mapInArrow(align, "doc_id long, start_word long, end_word long, source_id long, source_start long, "
                                  "source_end long, identity double").distinct()


def _with_range(chains: DataFrame, places: str, prefix: str) -> DataFrame:
    """The rounded word range around each chain; equal passages of a source share one."""
    low = F.greatest(F.get(places, 0) - MARGIN, F.lit(0))
    high = F.element_at(places, -1) + SEED_WORDS + MARGIN
    return (chains.withColumn(f"{prefix}low", (F.floor(low / RANGE_STEP) * RANGE_STEP).cast("long"))
            .withColumn(f"{prefix}high", (F.ceil(high / RANGE_STEP) * RANGE_STEP).cast("long")))


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words in enumerate(_words(batch.column(1))):
            ranges = batch.column(2)[row].as_py()
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column(0)[row].as_py()] * len(ranges), pa.int64()),
                 pa.array([r["low"] for r in ranges], pa.int64()), pa.array([r["high"] for r in ranges], pa.int64()),
                 pa.array([words[r["low"]:r["high"]].view(np.int64) for r in ranges], pa.list_(pa.int64()))],
                names=["doc_id", "low", "high", "words"])


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of at least 50 words that documents share with earlier ones."""
    return repeated_passages(read_table(spark, root, "documents"))
