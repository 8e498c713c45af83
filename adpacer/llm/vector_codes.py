"""Compressing vectors to a few bytes: one codebook entry per part of the vector.

Components are scaled to integers, so that every distance and every codebook
is exact and the same on each run and cluster.  The codebooks are improved in
rounds: each round assigns all parts to their nearest entries, and each task
returns only one sum per entry.

The nearest entries are found by walking a trie of the distinct parts.  Parts
in lexicographic order that begin alike share the summed distances of their
common components, and repeated parts are compared once and weigh as often as
they occur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from adpacer.llm.corpus import BROADCAST_ROWS, read_table, written
from adpacer.operators.joins import bounded_broadcast

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
#: Larger scaled components count as this; sums of squares then stay below 2^63.
LARGEST = 1 << 27
#: Parts walked at once; with 256 entries their distances fit in a core's cache.
WALKED = 256


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the nearest codebook entry for each of the distinct, sorted ``parts``."""
    found, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    if not len(parts):
        return found, error
    width = parts.shape[1]
    reach = max(int(parts.max()), int(codebook.max())) - min(int(parts.min()), int(codebook.min()))
    kind = np.int32 if width * reach ** 2 < 2 ** 31 else np.int64
    parts, entries = parts.astype(kind), codebook.T.astype(kind)
    splits = np.zeros(len(parts), np.int64)
    splits[1:] = np.argmax(parts[1:] != parts[:-1], axis=1)
    for at in range(0, len(parts), WALKED):
        block, split = parts[at:at + WALKED], splits[at:at + WALKED].copy()
        split[0] = 0
        nodes, total = np.zeros(1, np.int64), np.zeros((1, entries.shape[1]), kind)
        for depth in range(width):
            begin = np.flatnonzero(split <= depth)
            if len(begin) > len(nodes):
                total = total[np.searchsorted(nodes, begin, side="right") - 1]
            nodes = begin
            step = block[nodes, depth][:, None] - entries[depth]
            step *= step
            total += step
        found[at:at + WALKED], error[at:at + WALKED] = total.argmin(axis=1), total.min(axis=1)
    return found, error


def _scaled(vectors: pa.Array) -> np.ndarray:
    """One row of integers per vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct rows in lexicographic order, the place of each row among them, how often each occurs)."""
    order = np.lexsort(rows.T[::-1])
    ordered = rows[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    place = np.empty(len(rows), np.int64)
    place[order] = np.cumsum(fresh) - 1
    return ordered[fresh], place, np.bincount(place)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` without those that are null or hold a null or non-finite component."""
    return vectors.where("embedding is not null and size(embedding) > 0 and "
                         "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for ``vectors`` (vec_id, embedding, ...), all of one length.

    They start as the parts of the vectors with the smallest ids.  Each round
    replaces an entry by the rounded-down mean of the parts nearest to it; an
    entry that is nearest to none stays.
    """
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(entries).toArrow()
    books = _scaled(first["embedding"].combine_chunks())
    books = books.reshape(len(books), parts, -1).transpose(1, 0, 2)
    width = books.shape[2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            rows = _scaled(batch.column(0)).reshape(len(batch), parts, width)
            for part in range(parts if len(batch) else 0):
                leaves, _, weight = _distinct(rows[:, part])
                entry, _ = nearest_entries(leaves, books[part])
                np.add.at(total[part], entry, leaves * weight[:, None])
                np.add.at(count[part], entry, weight)
        part, entry = np.nonzero(count)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(total[part, entry].ravel()), width).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]), lists],
                                         names=["part", "entry", "n", "total"])

    for _ in range(rounds):
        found = (vectors.select("embedding").mapInArrow(sums, "part long, entry long, n long, total array<long>")
                 .groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.col("total")[k]) for k in range(width))).toArrow())
        table = np.column_stack([c.to_numpy() for c in found.columns]).astype(np.int64)
        books = books.copy()
        books[table[:, 0], table[:, 1]] = table[:, 3:] // table[:, 2:3]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` (embedding, ...) with last columns ``code``, one entry index per part, and ``error``.

    ``error`` is the squared distance between the scaled vector and the
    entries that stand for it.  Existing columns of these names are replaced.
    """
    kept = [c for c in vectors.columns if c.lower() not in ("code", "error")]
    rows = vectors.select(F.col("embedding").alias("vector"), F.struct(*kept).alias("row"))
    parts = len(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, error = np.zeros((len(batch), parts), np.int32), np.zeros(len(batch), np.int64)
            cut = _scaled(batch.column(0)).reshape(len(batch), parts, -1) if len(batch) else None
            for part in range(parts if len(batch) else 0):
                leaves, place, _ = _distinct(cut[:, part])
                entry, distance = nearest_entries(leaves, books[part])
                code[:, part] = entry[place]
                error += distance[place]
            codes = pa.FixedSizeListArray.from_arrays(pa.array(code.ravel()), parts).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(1), codes, pa.array(error)], names=["row", "code", "error"])

    schema = rows.select("row").schema.add("code", ArrayType(IntegerType())).add("error", "long")
    return rows.mapInArrow(encode, schema).select(*[F.col("row")[c].alias(c) for c in kept], "code", "error")


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(``vectors`` with ``code`` and ``error``, the codebooks), fitted on and applied to all usable ``vectors``.

    Vectors that are null or hold a null or non-finite component are dropped,
    and so are those of another length than the vector with the smallest id.
    Repeated rows are coded alike and weigh as often as they occur; fewer
    vectors than ``entries`` give as many entries.  Without usable vectors
    the result has no rows and the codebooks no entries.  The length must be
    a multiple of ``parts``.
    """
    usable = usable_vectors(vectors)
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").select(F.size("embedding")).first()
    if first is None:
        return encode_vectors(usable, np.zeros((parts, 0, 1), np.int64)), np.zeros((parts, 0, 1), np.int64)
    if first[0] % parts:
        raise ValueError(f"vectors of {first[0]} components can't be cut into {parts} equal parts")
    usable = usable.where(F.size("embedding") == first[0])
    books = fit_codebooks(usable, parts, entries, rounds)
    return encode_vectors(usable, books), books


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for every usable embedding."""
    coded, books = compress_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
    hexed = F.concat_ws("", F.transform("code", lambda i: F.lpad(F.lower(F.hex(i)), 2, "0")))
    coded = written(coded.select("vec_id", "label", hexed.alias("code"), "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(bounded_broadcast(by_label, BROADCAST_ROWS), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
