"""Exact similarity join of documents on their word shingles.

Every document's set of shingles is put in one common order, rare ones first.
Two sets as similar as asked then share one of their first few shingles, so an
index of these finds every pair.  Two relations between sets save most of the
work:

* In an index list, sets of one size that hold the shingle at one position
  form a block.  Sizes and positions bound the similarity of all pairs of two
  blocks, so a block that can't be linked with any other one is skipped whole.
* Of the sets left in a list, one is compared with the others in full.  Sets
  that are highly similar to it get their answers from its answers, corrected
  by the few shingles in which they differ from it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpacer.llm.corpus import BROADCAST_ROWS, read_table, written
from adpacer.llm.set_links import Sets, documents_by_component, links_in_buckets
from adpacer.llm.textkernels import mix64, shingle_sets
from adpacer.operators.joins import bounded_broadcast

#: Cells in which the documents holding a shingle are counted: 2^22, a byte each when sent to the tasks.
#: They only set the order of the shingles; more cells make shorter index lists, never other results.
CELL_BITS = 22
SEGMENTS = 64
#: Tasks whose counts are added up at once.
ADDED = 64


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _describe(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b): the size of each document's set and two hashes of it."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, len(batch)), np.uint64)
            for row, shingles in enumerate(shingle_sets(batch.column(1), width)):
                if len(shingles):
                    rows[:, row] = len(shingles), shingles.sum(), np.bitwise_xor.reduce(mix64(shingles))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(r.view(np.int64)) for r in rows)],
                                             names=["doc_id", "n_shingles", "set_a", "set_b"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set_a long, set_b long")


def _frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """For each cell, about 8 times the logarithm of the number of documents with a shingle in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), width):
                total[_cells(shingles)] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(SEGMENTS, TaskContext.get().partitionId() // ADDED)), pa.array(np.arange(SEGMENTS)),
             pa.array([part.tobytes() for part in np.split(total, SEGMENTS)], pa.binary())],
            names=["part", "segment", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros((1 << CELL_BITS) // SEGMENTS, np.uint32)
        for counts in rows["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.uint32)
        return pa.table({"part": [rows["part"][0].as_py() // ADDED], "segment": rows["segment"][:1],
                         "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part long, segment long, counts binary"
    rows = docs.select("text").mapInArrow(count, schema)
    while True:
        rows = written(rows.groupBy("part", "segment").applyInArrow(add, schema), "shingle-frequencies")
        if rows.groupBy("segment").count().where("count > 1").isEmpty():
            break
    parts = rows.orderBy("segment").toArrow()["counts"]
    total = np.concatenate([np.frombuffer(p.as_buffer(), np.uint32) for p in parts] or [np.zeros(1 << CELL_BITS, np.uint32)])
    return np.minimum(8 * np.log2(1 + total.astype(np.float64)), 255).astype(np.uint8)


def _index(docs: DataFrame, frequencies: np.ndarray, width: int, percent: int) -> DataFrame:
    """(bucket, id, size, position): the shingles by which a set can be found, and their places in the common order."""

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes, counts = [np.zeros(0, np.uint64)], np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for row, shingles in enumerate(shingle_sets(batch.column(1), width)):
                if len(shingles):
                    sizes[row], counts[row] = len(shingles), len(shingles) * (100 - percent) // 100 + 1
                    order = np.argsort(frequencies[_cells(shingles)], kind="stable")
                    found.append(shingles[order[:counts[row]]])
            position = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), counts))),
                 pa.array(np.repeat(sizes, counts)), pa.array(position)], names=["bucket", "id", "size", "position"])

    return docs.mapInArrow(first_shingles, "bucket long, id long, size long, position long")


def _without_skipped_blocks(entries: DataFrame, percent: int) -> DataFrame:
    """``entries`` without the blocks of a list that no other set of the list can be linked with.

    Linked sets differ in size by the factor 100 / percent at most.  A set
    whose remaining shingles can't cover an intersection with a set of its own
    size, because its position is late, can only be linked with a smaller set,
    for which the position isn't late.
    """
    late = F.col("size") - F.col("position") < F.col("size") * (2 * percent / (100 + percent)) - 1e-6
    scaled = F.floor(F.log("size") * 1_000_000)
    reach = math.ceil(math.log(100 / percent) * 1_000_000) + 1
    near = Window.partitionBy("bucket").orderBy("scaled").rangeBetween(-reach, reach)
    blocks = (entries.groupBy("bucket", "size", "position").agg(F.count("*").alias("n")).withColumn("scaled", scaled)
              .withColumn("late", late).withColumn("all", F.sum("n").over(near))
              .withColumn("early", F.sum(F.when(F.col("late"), 0).otherwise(F.col("n"))).over(near)))
    linkable = blocks.where(F.when(F.col("late"), F.col("early") > 0).otherwise(F.col("all") > 1))
    return entries.join(linkable.select("bucket", "size", "position"), ["bucket", "size", "position"])


def derived_overlaps(queries: Sets) -> Callable[[Sets], np.ndarray]:
    """Intersections with each query, derived from those with the first one.

    |q & t| = |first & t| + |(q - first) & t| - |(first - q) & t|, so only the
    shingles in which a query differs from the first are counted again.
    """
    ids, sizes, shingles = queries
    first = np.sort(shingles[:sizes[0]])
    owner = np.repeat(np.arange(len(ids)), sizes)
    in_first = first[np.minimum(np.searchsorted(first, shingles), len(first) - 1)] == shingles
    extra = np.unique(shingles[~in_first])
    changes = np.zeros((len(first) + len(extra), len(ids)), np.int8)
    changes[:len(first)] = -1
    changes[np.searchsorted(first, shingles[in_first]), owner[in_first]] = 0
    changes[len(first) + np.searchsorted(extra, shingles[~in_first]), owner[~in_first]] = 1
    known = np.concatenate((first, extra))
    differs = changes.any(axis=1)
    order = np.argsort(known[differs])
    known, changes = known[differs][order], changes[differs][order]

    def count(targets: Sets) -> np.ndarray:
        _, target_sizes, target_shingles = targets
        row = np.repeat(np.arange(len(target_sizes)), target_sizes)
        shared = first[np.minimum(np.searchsorted(first, target_shingles), len(first) - 1)] == target_shingles
        common = np.repeat(np.bincount(row[shared], minlength=len(target_sizes))[:, None], len(ids), axis=1)
        if len(known):
            at = np.minimum(np.searchsorted(known, target_shingles), len(known) - 1)
            hit = known[at] == target_shingles
            rows, starts = np.unique(row[hit], return_index=True)
            if len(rows):
                common[rows] += np.add.reduceat(changes[at[hit]], starts, axis=0, dtype=np.int64)
        return common

    return count


def join_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs`` (doc_id, text, ...).

    Two documents are linked when 100 * |intersection| >= percent * |union|
    of their sets of ``width``-word shingles; component_id is the smallest
    doc_id reachable over links.  Words are lower-cased A to Z.  A text with
    fewer words than ``width`` has its word sequence as its only shingle.  A
    null, empty or blank text has an empty set and links with nothing.
    Repeated rows share their result.  A row without doc_id takes the
    component of its set and never links others; alone, its component is
    null.  Other columns are ignored.
    """
    described = written(_describe(docs, width), "shingle-counts")
    keys = ["n_shingles", "set_a", "set_b"]
    classes = written(described.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("id")), "distinct-sets")
    copies = described.join(classes, keys).where("doc_id <> id").select("doc_id").distinct()
    distinct = (docs.where("doc_id is not null").select("doc_id", "text")
                .join(bounded_broadcast(copies, BROADCAST_ROWS), "doc_id", "left_anti"))
    entries = written(_index(distinct, _frequencies(distinct, width), width, percent), "first-shingles")
    lists = (entries.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high"))
             .where("low < high").select("bucket"))
    entries = written(entries.join(lists, "bucket"), "shingle-index")
    members = written(_without_skipped_blocks(entries, percent).select("bucket", "id", "size").distinct(), "linkable-sets")
    links = links_in_buckets(docs, members, width, percent, derived_overlaps)
    return documents_by_component(described, classes, links)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all documents linked over five-word shingles at similarity 0.8."""
    return join_components(read_table(spark, root, "documents"))
