"""Exact token counts of whole texts, with huge texts counted in overlapping chunks.

Most texts are counted where they are read.  A huge text is cut into chunks
that overlap, so that several workers share it.  Neighbouring chunks are
encoded with offsets and spliced at a place in their overlap where the
tokenizer is certain to cut: before white space that follows other text.
Where an overlap has no such place, or an encoding doesn't cut there, the
text is counted again with wider overlaps, at last in one piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpacer.llm.corpus import read_table, written
from adpacer.llm.tokenization import encoder, spaced_words, tokenizer_path

CHUNK_CHARS, OVERLAP_CHARS, WIDEN = 1 << 15, 256, 16
TOKEN_LIMIT = 1024
_STABLE = re.compile(r"(?<=[^\s\x1c-\x1f])(?=[ \t-\r])")


def token_counts(docs: DataFrame, tokenizer: str, chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) per row of ``docs`` (doc_id, text, ...).

    ``tokenizer`` is the file of a byte-level tokenizer.  Counts are those of
    encoding the whole text without added special tokens.  A null or empty
    text has none.  Repeated rows are counted once each.
    """
    first = written(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _count_short(batches, tokenizer, chunk_chars),
        "doc_id long, row long, n_bytes long, n_tokens long, text string"), "token-counts")
    short = first.where("text is null").select("doc_id", "n_bytes", "n_tokens")
    huge = first.where("text is not null").select("doc_id", "row", "n_bytes", "text")
    while not huge.isEmpty():
        counts = written(_chunked(huge, tokenizer, chunk_chars, overlap_chars), "chunk-counts")
        done = huge.drop("text").join(counts.where("aligned"), "row")
        short = short.union(done.select("doc_id", "n_bytes", "n_tokens"))
        huge = huge.join(counts.where("not aligned"), "row", "left_semi")
        overlap_chars *= WIDEN
    return short


def _count_short(batches: Iterator[pa.RecordBatch], tokenizer: str, most: int) -> Iterator[pa.RecordBatch]:
    """Counts of texts of up to ``most`` characters; longer ones pass on with their text."""
    encode, row = encoder(tokenizer), TaskContext.get().partitionId() << 40
    for batch in batches:
        sizes, counts, long = [], [], []
        for text in batch.column(1).cast(pa.binary()):
            raw = text.as_py() or b""
            sizes.append(len(raw))
            if len(raw) <= most or len(decoded := raw.decode()) <= most:
                counts.append(encode.count(spaced_words(raw)))
                long.append(None)
            else:
                counts.append(None)
                long.append(decoded)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.arange(row, row + len(batch))), pa.array(sizes, pa.int64()),
             pa.array(counts, pa.int64()), pa.array(long, pa.string())],
            names=["doc_id", "row", "n_bytes", "n_tokens", "text"])
        row += len(batch)


def _chunked(huge: DataFrame, tokenizer: str, chunk: int, overlap: int) -> DataFrame:
    """(row, n_tokens, aligned) of each text of ``huge`` (row, text) from chunks that overlap by ``overlap``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                starts = [x for x in range(0, len(text), chunk) if x == 0 or len(text) - x > overlap]
                ends = [x + overlap for x in starts[1:]] + [len(text)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(starts), pa.int64()), pa.array(range(len(starts)), pa.int32()),
                     pa.array([x == len(text) for x in ends]), pa.array([text[a:b] for a, b in zip(starts, ends, strict=True)])],
                    names=["row", "chunk", "last", "text"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).tokenizer
        for batch in batches:
            found = []
            for number, last, text in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
                spans = np.array(encode.encode(text, add_special_tokens=False).offsets, np.int64).reshape(-1, 2)
                low = 0 if number == 0 else _splice(text[:overlap], spans, 0)
                high = len(text) if last else _splice(text[-overlap:], spans, len(text) - overlap)
                found.append(None if low is None or high is None else
                             int(((spans[:, 1] > low) & (spans[:, 1] <= high)).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["row", "n"])

    chunks = huge.select("row", "text").mapInArrow(cut, "row long, chunk int, last boolean, text string")
    counts = chunks.repartition("row", "chunk").mapInArrow(count, "row long, n long")
    return counts.groupBy("row").agg(F.sum("n").alias("n_tokens"), F.every(F.col("n").isNotNull()).alias("aligned"))


def _splice(shared: str, spans: np.ndarray, start: int) -> int | None:
    """The first stable place in the overlap ``shared``, which begins at ``start``, if the encoding cuts there."""
    place = _STABLE.search(shared)
    if not place:
        return None
    at = start + place.start()
    return None if ((spans[:, 0] < at) & (spans[:, 1] > at)).any() else at


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents and whether they exceed the context limit."""
    counts = token_counts(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
