"""Packing documents into fixed-length training sequences by harmonic classes.

A sequence holds C tokens.  Class k holds pieces of which exactly k fit, so
its sequences are filled by counting: every worker numbers its own pieces per
class, and adding up the workers' totals turns those numbers into sequences.
Documents are cut where that leaves almost no room unused.  What a class has
left over after its last full sequence is a bounded number of pieces; these
share the last few sequences, placed longest first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpacer.llm.corpus import BROADCAST_ROWS, read_table, written
from adpacer.llm.tokenization import encoder, tokenizer_path, words
from adpacer.operators.joins import bounded_broadcast

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: Share of a sequence that equal pieces of one class may leave unused.
SLACK = 1 / 128


@lru_cache(maxsize=4)
def cut_plan(capacity: int) -> np.ndarray:
    """For each remaining length below ``capacity``, the piece to cut off next; the whole length if it packs well."""
    lengths = np.arange(1, capacity)
    well = np.concatenate(([False], (capacity % lengths <= SLACK * capacity) | (lengths * 64 < capacity)))
    pieces, first = np.zeros(capacity, np.int64), np.zeros(capacity, np.int64)
    good = np.flatnonzero(well)[::-1]
    for length in range(1, capacity):
        if well[length]:
            pieces[length], first[length] = 1, length
            continue
        options = good[good < length]
        best = np.argmin(pieces[length - options])
        pieces[length], first[length] = 1 + pieces[length - options[best]], options[best]
    return first


def pieces_of(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Every document cut into pieces, numbered per worker and class."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, plan, numbers = encoder(tokenizer), cut_plan(capacity), np.zeros(capacity + 1, np.int64)
        worker = TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                rows = []
                texts = (text.as_py() or b"" for text in part.column(1).cast(pa.binary()))
                for row, text_ids in enumerate(encode.ids_of_texts(texts, words)):
                    ids = np.append(text_ids, end_id).astype("<u4")
                    start = 0
                    while start < len(ids):
                        left = len(ids) - start
                        length = capacity if left >= capacity else int(plan[left])
                        fit = capacity // length
                        rows.append((row, start, length, zlib.crc32(ids[start:start + length]), len(ids), fit, numbers[fit]))
                        numbers[fit] += 1
                        start += length
                table = np.array(rows, np.int64).reshape(-1, 7)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(table[:, 0])), *(pa.array(table[:, k]) for k in range(1, 7)),
                     pa.array(np.full(len(table), worker, np.int64))],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "fit", "number", "worker"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, fit long, number long, worker long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset) per piece of ``docs`` (doc_id, text, ...).

    A document is its text's ids followed by ``end_id``; a null or empty text
    is ``end_id`` alone.  Each id lies in exactly one piece.  Pieces of a
    sequence follow each other without gaps from offset 0 and hold
    ``capacity`` ids at most.  Repeated rows are packed once each.  Sequence
    ids are unique but not gapless.
    """
    pieces = written(pieces_of(docs, tokenizer, capacity, end_id), "pieces")
    counts = pieces.groupBy("fit", "worker").agg(F.count("*").alias("n"))
    before = Window.partitionBy("fit").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("fit", "worker", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                           F.sum("n").over(Window.partitionBy("fit")).alias("total"))
    numbered = (pieces.join(bounded_broadcast(counts, BROADCAST_ROWS), ["fit", "worker"])
                .withColumn("number", F.col("number") + F.col("before")))
    within = F.col("number") < F.floor(F.col("total") / F.col("fit")) * F.col("fit")
    content = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    sequence = F.floor(F.col("number") / F.col("fit")) * (capacity + 1) + F.col("fit")
    earlier = Window.partitionBy("sequence_id").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    alone = numbered.where(within & (F.col("fit") == 1)).select(
        *content, sequence.alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    shared = (numbered.where(within & (F.col("fit") > 1)).withColumn("sequence_id", sequence)
              .select(*content, "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset")))

    def place(rows: pa.Table) -> pa.Table:
        return _first_fit(rows, capacity)

    left = numbered.where(~within).select(*content, "fit", "number")
    schema = alone.schema
    last = left.groupBy().applyInArrow(place, schema)
    return alone.union(shared).union(last)


def _first_fit(rows: pa.Table, capacity: int) -> pa.Table:
    """Place leftover pieces, longest first, into the first sequence with room; ids are multiples of capacity + 1."""
    rows = rows.sort_by([("length", "descending"), ("fit", "ascending"), ("number", "ascending")])
    lengths = rows["length"].to_numpy()
    used = np.zeros(int(2 * lengths.sum() // capacity) + 2, np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        at = int(np.argmax(used + length <= capacity))
        sequence[i], offset[i] = at, used[at]
        used[at] += length
    rows = rows.drop_columns(["fit", "number"])
    return (rows.append_column("sequence_id", pa.array(sequence * (capacity + 1)))
            .append_column("offset", pa.array(offset)))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"))
