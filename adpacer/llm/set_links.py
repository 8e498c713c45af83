"""Links between similar sets that share a bucket, without comparing all pairs of a bucket.

Work grows with the sets, not with the pairs of a group:

* everyone is first compared with one hub, that of the most of its buckets,
  which joins most of a large group;
* only members still apart from the bucket's largest group are then compared
  with all of it, in blocks of bounded size, and each block returns at most
  one link per member instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpacer.llm.components import connected_components
from adpacer.llm.corpus import BROADCAST_ROWS, written
from adpacer.llm.textkernels import shingle_sets
from adpacer.operators.joins import bounded_broadcast

#: Shingles that one side of a comparison block holds; about 4 MB.
BLOCK_SHINGLES = 1 << 19
HUB_ROUNDS = 2

#: Some sets of a block: their ids, their sizes, and their shingles one after the other.
Sets = tuple[np.ndarray, np.ndarray, np.ndarray]
#: Given some sets, a function from other sets to the sizes of all intersections, a row for each of the others.
Overlaps = Callable[[Sets], Callable[[Sets], np.ndarray]]


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            sets = list(shingle_sets(part.column(1), width))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["id", "shingles"])


def links_in_buckets(docs: DataFrame, members: DataFrame, width: int, percent: int,
                     overlaps: Overlaps | None = None) -> DataFrame:
    """Verified links (a, b) that connect all linked sets sharing a bucket.

    ``members`` (bucket, id, size) names sets by the doc_id of a document in
    ``docs`` that has them.  Sets are linked when 100 * |intersection| >=
    percent * |union|.  ``overlaps`` counts the common shingles.
    """
    wanted = bounded_broadcast(members.select(F.col("id").alias("doc_id")).distinct(), BROADCAST_ROWS)
    sets = written(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
                   .mapInArrow(partial(_sets, width=width), "id long, shingles array<long>"), "shingle-sets")

    found = []
    labels = members.select("id", "size", F.col("id").alias("label")).distinct()
    for turn in range(HUB_ROUNDS):
        met = _apart(members, labels, turn).where("label <> main").groupBy("id", "size", "hub").agg(F.count("*").alias("n"))
        pairs = written(met.groupBy("id", "size").agg(F.max(F.struct("n", "hub"))["hub"].alias("hub")).select(
            F.col("hub.id").alias("key"), "id", "size", F.col("hub.size").alias("hub_size")), "hub-pairs")
        queries = pairs.select("key", F.col("key").alias("id"), F.col("hub_size").alias("size")).distinct()
        found.append(written(_compare(_blocks(pairs, queries), sets, percent, overlaps or counted_overlaps), "hub-links"))
        labels = written(_relabelled(labels, found[-1]), "labels")
    rest = written(_apart(members, labels, HUB_ROUNDS).where("label <> main").drop("hub"), "apart")
    queries = rest.select(F.col("main").alias("key"), "id", "size").distinct()
    targets = labels.select(F.col("label").alias("key"), "id", "size").join(
        queries.select("key").distinct(), "key", "left_semi")
    # Similar sets share many buckets.  Those whose members apart have the same lowest hash are compared as one.
    several = (rest.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                          F.min(F.xxhash64("id")).alias("key")).where("low < high"))
    among = rest.join(several, "bucket").select("key", "id", "size").distinct()
    tasks = _blocks(targets.union(among), queries.union(among))
    found.append(written(_compare(tasks, sets, percent, overlaps or counted_overlaps), "block-links"))
    edges = found[0]
    for more in found[1:]:
        edges = edges.union(more)
    return edges


def documents_by_component(signed: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``signed``.

    ``signed`` (doc_id, n_shingles, set_a, set_b) tells each document's set by
    its size and two hashes, ``classes`` has one row with an ``id`` per set
    that isn't empty, and ``links`` (a, b) connect such ids.  An empty set is
    a component of its own.
    """
    keys = ["n_shingles", "set_a", "set_b"]
    component = connected_components(links)
    named = (classes.join(component, classes["id"] == component["node"], "left")
             .select(*keys, F.coalesce("component", "id").alias("component_id")))
    filled = (signed.where("n_shingles > 0").select("doc_id", *keys).join(named, keys)
              .select("doc_id", "n_shingles", "component_id"))
    return filled.union(signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _apart(members: DataFrame, labels: DataFrame, turn: int) -> DataFrame:
    """Members of buckets that still hold several groups, with the bucket's largest group as ``main``.

    ``hub`` is one member of that group, another one each ``turn``.
    """
    labelled = members.join(labels.select("id", "label"), "id")
    order = F.struct(F.xxhash64("id", F.lit(turn)).alias("order"), "id", "size")
    groups = labelled.groupBy("bucket", "label").agg(F.count("*").alias("n"), F.min(order).alias("hub"))
    mains = (groups.groupBy("bucket").agg(F.count("*").alias("groups"), F.max(F.struct("n", "label", "hub")).alias("top"))
             .where("groups > 1").select("bucket", F.col("top.label").alias("main"), F.col("top.hub").alias("hub")))
    return labelled.join(mains, "bucket")


def _relabelled(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels after moving each linked member to the group of the smallest one it is linked with.

    Equal labels always mean connected members; members with different
    labels may still turn out to be connected.
    """
    mine = labels.select(F.col("id").alias("b"), F.col("label").alias("to"))
    moves = (links.join(labels.select(F.col("id").alias("a"), "label"), "a").join(mine, "b").where("to < label")
             .groupBy("label").agg(F.min("to").alias("to")))
    again = moves.select(F.col("label").alias("to"), F.col("to").alias("next"))
    moves = moves.join(again, "to", "left").select("label", F.coalesce("next", "to").alias("to"))
    return labels.join(moves, "label", "left").select("id", "size", F.coalesce("to", "label").alias("label"))


def _blocks(targets: DataFrame, queries: DataFrame) -> DataFrame:
    """(task, query, id): each target of a key meets each of its queries in exactly one task of bounded size."""
    rows = written(targets.select("key", "id", "size", F.lit(False).alias("query"))
                   .union(queries.select("key", "id", "size", F.lit(True))), "comparisons")
    is_query = F.col("query")
    blocks = lambda side: F.lit(1) + F.floor(F.sum(F.when(side, F.col("size"))) / BLOCK_SHINGLES)
    counts = rows.groupBy("key").agg(blocks(~is_query).alias("targets"), blocks(is_query).alias("queries"))
    either = lambda query, target: F.when(is_query, F.col(query)).otherwise(F.col(target))
    return (rows.join(counts.where("targets is not null and queries is not null"), "key")
            .withColumn("own", F.pmod(F.xxhash64("id"), either("queries", "targets")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), either("targets", "queries") - 1)))
            .select(F.xxhash64("key", either("other", "own"), either("own", "other")).alias("task"), "query", "id"))


def _compare(tasks: DataFrame, sets: DataFrame, percent: int, overlaps: Overlaps) -> DataFrame:
    full = bounded_broadcast(tasks, BROADCAST_ROWS).join(sets, "id")

    def block_links(rows: pa.Table) -> pa.Table:
        return _block_links(rows, percent, overlaps)

    return full.groupBy("task").applyInArrow(block_links, "a long, b long")


def _chunks(rows: pa.Table, most_rows: int) -> Iterator[Sets]:
    """(ids, set sizes, shingles) of consecutive rows holding about 2^18 shingles at most."""
    sizes = rows["shingles"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    total, at = np.cumsum(sizes), 0
    while at < len(sizes):
        end = int(np.searchsorted(total, (total[at - 1] if at else 0) + (1 << 18), side="right"))
        end = min(max(end, at + 1), at + most_rows)
        part = rows.slice(at, end - at)
        flat = part["shingles"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        yield part["id"].to_numpy(), sizes[at:end], flat
        at = end


def counted_overlaps(queries: Sets) -> Callable[[Sets], np.ndarray]:
    """Intersections by looking every shingle up among those of the queries."""
    query_ids, query_sizes, query_shingles = queries
    known, place = np.unique(query_shingles, return_inverse=True)
    held = np.zeros((len(known) + 1, len(query_ids)), np.uint8)
    held[place, np.repeat(np.arange(len(query_ids)), query_sizes)] = 1

    def count(targets: Sets) -> np.ndarray:
        _, sizes, shingles = targets
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        at[known[at] != shingles] = len(known)
        return np.add.reduceat(held[at], np.concatenate(([0], np.cumsum(sizes)[:-1])), axis=0, dtype=np.int64)

    return count


def _block_links(rows: pa.Table, percent: int, overlaps: Overlaps) -> pa.Table:
    """Links (member, smallest member it is connected with here) among targets and queries of one task."""
    a, b = [], []
    for queries in _chunks(rows.filter(rows["query"]), 64):
        query_ids, query_sizes, _ = queries
        count = overlaps(queries)
        for targets in _chunks(rows.filter(pc.invert(rows["query"])), 4096):
            ids, sizes, _ = targets
            common = count(targets)
            linked = 100 * common >= percent * (sizes[:, None] + query_sizes[None, :] - common)
            low, other = ids.copy(), query_ids.copy()
            far = np.iinfo(np.int64).max
            while True:
                other = np.minimum(other, np.where(linked, low[:, None], far).min(axis=0))
                new = np.minimum(low, np.where(linked, other[None, :], far).min(axis=1))
                if (new == low).all():
                    break
                low = new
            for nodes, lowest in ((ids, low), (query_ids, other)):
                moved = nodes != lowest
                a.append(nodes[moved])
                b.append(lowest[moved])
    none = np.zeros(0, np.int64)
    return pa.table({"a": np.concatenate([none, *a]), "b": np.concatenate([none, *b])})
