"""Near-duplicate documents by circulant MinHash.

A document's words (lower-cased A to Z) form a set of word shingles.  One
fixed permutation is applied to the shingle hashes and a second one, shifted
by one place per coordinate, supplies all signature coordinates.  Documents
that agree in a band of coordinates are compared on their full sets.

Documents with equal sets are compared once, through their smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpacer.llm.corpus import BROADCAST_ROWS, read_table, written
from adpacer.llm.set_links import documents_by_component, links_in_buckets
from adpacer.llm.textkernels import mix64, shingle_sets
from adpacer.operators.joins import bounded_broadcast

#: A pair at similarity 0.8 agrees in no band of 4 with probability (1 - 0.8^4)^20 = 0.00003.
BANDS, ROWS_PER_BAND = 20, 4
PLACES = 1 << 20


@lru_cache(maxsize=1)
def _shifted_permutation() -> np.ndarray:
    """Row p holds the permuted value of place p under each successive shift."""
    width = BANDS * ROWS_PER_BAND
    values = np.random.default_rng(11).permutation(PLACES).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate((values, values[:width])), width)


def _signature(shingles: np.ndarray) -> np.ndarray:
    places = (mix64(shingles) >> np.uint64(44)).astype(np.int64)
    table = _shifted_permutation()
    lowest = table[places[:4096]].min(axis=0)
    for at in range(4096, len(places), 4096):
        np.minimum(lowest, table[places[at:at + 4096]].min(axis=0), out=lowest)
    return lowest


def _sign(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = len(batch)
        sizes, sums, mixes = np.zeros(rows, np.int64), np.zeros(rows, np.uint64), np.zeros(rows, np.uint64)
        lowest = np.zeros((rows, BANDS * ROWS_PER_BAND), np.uint64)
        for row, shingles in enumerate(shingle_sets(batch.column(1), width)):
            sizes[row] = len(shingles)
            if len(shingles):
                sums[row], mixes[row] = shingles.sum(), np.bitwise_xor.reduce(mix64(shingles))
                lowest[row] = _signature(shingles)
        bands = lowest.reshape(rows, BANDS, ROWS_PER_BAND)
        keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None, :], rows, axis=0)
        for k in range(ROWS_PER_BAND):
            keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k] + np.uint64(1))
        lists = pa.ListArray.from_arrays(np.arange(0, (rows + 1) * BANDS, BANDS, dtype=np.int32),
                                         pa.array(keys.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), pa.array(sums.view(np.int64)), pa.array(mixes.view(np.int64)), lists],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def near_duplicate_components(docs: DataFrame, width: int = 4, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row of ``docs`` (doc_id, text, ...).

    Two documents are linked when 100 * |intersection| >= percent * |union|
    of their shingle sets; component_id is the smallest doc_id reachable over
    links.  A text with fewer words than ``width`` has its word sequence as
    its only shingle.  A null, empty or blank text has an empty set and links
    with nothing.  Repeated rows share their result.  A row without doc_id
    takes the component of its set and never links others; alone, its
    component is null and it is kept.  Other columns are ignored.
    """
    signed = written(docs.select("doc_id", "text").mapInArrow(
        partial(_sign, width=width), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"),
        "signatures")
    classes = written(signed.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b")
                      .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "distinct-sets")
    links = _links_between_sets(docs, classes.where("id is not null"), width, percent)
    return documents_by_component(signed, classes, links).withColumn("kept", F.expr("doc_id <=> component_id"))


def _links_between_sets(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Enough verified links (a, b) between distinct sets to connect all that are linked."""
    spread = classes.select(F.explode("bands").alias("bucket"), "id", F.col("n_shingles").alias("size"))
    shared = spread.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    return links_in_buckets(docs, written(spread.join(shared, "bucket"), "buckets"), width, percent)


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id."""
    dropped = (near_duplicate_components(docs, width, percent).where("not kept and doc_id is not null")
               .select("doc_id").distinct())
    return docs.join(bounded_broadcast(dropped, BROADCAST_ROWS), "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents over four-word shingles at similarity 0.8."""
    return near_duplicate_components(read_table(spark, root, "documents"))
