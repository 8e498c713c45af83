"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source starts with the same fractional number of copies,
chosen so that the source's words add up to its target.  Fractions are then
settled in pairs: words move at random from one document to the other until
one of them has a whole number of copies.  A move changes neither the
source's words nor any document's expected copies.  Documents meet in groups
of bounded size, and the one fraction left of each group goes up a reduction
tree, so no source has to fit into one task.  Some settled documents go with
it, against which a source's last fraction is rounded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpacer.llm.corpus import BROADCAST_ROWS, read_table, written
from adpacer.llm.textkernels import mix64
from adpacer.operators.joins import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]+"
#: Most copies of one document, and how far a target may exceed its source's words.
MOST_COPIES = 3
GROUP_ROWS = 4096
#: Longest and shortest documents, with and without a further copy each, that go up with a group's fraction.
CARRIED = 64
WEIGHTS = (5.0, 2.0, 1.0)


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``sources`` (source, ...; one row each) with ``weight``: ``weights`` repeated in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    return sources.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))


def source_targets(sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``sources`` (source, source_size, weight; one row each) with ``target``.

    Targets share the words of all sources by weight.  None exceeds ``most``
    times its source's words; the excess is shared by weight among the rest.
    """
    cap = most * F.col("source_size")
    by_room = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    later = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0)))
             / F.sum("weight").over(later))
    levels = sources.withColumn("level", level).withColumn("room", cap / F.col("weight"))
    # Sources fill up in order of room; the first that has more room than the level sets it for all after it.
    shared = F.min(F.when(F.col("room") >= F.col("level"), F.struct("room", "level"))).over(everything)["level"]
    return (levels.withColumn("shared", shared)
            .withColumn("target", F.coalesce(F.least(cap.cast("double"), F.col("shared") * F.col("weight")), cap))
            .drop("level", "room", "shared"))


def _settle(rows: pa.Table) -> pa.Table:
    """Pair the fractions of one group until at most one is left; a source's only group rounds that one too.

    Otherwise ``open`` marks it and the documents that go up with it.
    """
    size, part = rows["words"].to_numpy().astype(float), rows["part"].to_numpy().copy()
    key = rows["key"].to_numpy()
    chance = (mix64(key.astype(np.int64).view(np.uint64) + np.uint64(77)) >> np.uint64(11)) / float(1 << 53)
    order = np.lexsort((key, -size))
    held = -1
    for i in order[(part[order] > 0) & (part[order] < 1)].tolist():
        if held < 0:
            held = i
            continue
        a, b, p, q = size[held], size[i], part[held], part[i]
        to_held, to_next = min(a * (1 - p), b * q), min(a * p, b * (1 - q))
        if chance[i] * (to_held + to_next) < to_next:
            p, q = p + to_held / a, q - to_held / b
        else:
            p, q = p - to_next / a, q + to_next / b
        part[held], part[i] = (round(x) if min(x, 1 - x) < 1e-9 else x for x in (p, q))
        left = [x for x in (held, i) if 0 < part[x] < 1]
        held = left[0] if left else -1
    open_ = np.zeros(len(part), bool)
    if held >= 0 and rows["groups"][0].as_py() <= 1:
        _round_last(held, size, part, order, chance[held])
    elif held >= 0:
        open_[held] = True
        for whole in (0, 1):
            fit = order[(part[order] == whole) & (size[order] <= size[held])]
            open_[fit[:CARRIED]] = open_[fit[-CARRIED:]] = True
    for name, values in (("part", part), ("open", open_)):
        rows = rows.set_column(rows.column_names.index(name), name, pa.array(values))
    return rows


def _round_last(held: int, size: np.ndarray, part: np.ndarray, order: np.ndarray, chance: float) -> None:
    """Round the last fraction; other documents, longest first, give or take copies to offset the words that moves."""
    up = chance < part[held]
    moved = size[held] * ((1 - part[held]) if up else part[held])
    part[held] = float(up)
    for i in order.tolist():
        if i != held and part[i] == float(up) and size[i] <= moved:
            part[i] = 1 - part[i]
            moved -= size[i]


def whole_copies(units: DataFrame) -> DataFrame:
    """``units`` (key, source, words, copies double) with whole ``copies``.

    Each source's words times copies keep their sum, up to one small
    document.  The last fraction of a source is rounded against
    whole documents.  The result depends only on the rows, not on their order
    or partitions.  Units without words get no copies.
    """
    split = units.where("words > 0").withColumn("base", F.floor(F.col("copies") + 1e-9))
    split = split.withColumn("part", F.greatest(F.col("copies") - F.col("base"), F.lit(0.0)))
    groups = split.groupBy("source").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("groups"))
    groups = written(groups, "mixing-groups")
    most = groups.agg(F.max("groups")).first()[0] or 1
    level = _with_source(split, groups).select("key", "source", "words", "base", "part", "groups", F.lit(True).alias("open"),
                         F.pmod(F.xxhash64("key"), "groups").alias("node"))
    settled = None
    while True:
        done = written(level.groupBy("source", "node").applyInArrow(_settle, level.schema), "mixing-level")
        whole = done.where("not open")
        settled = whole if settled is None else settled.union(whole)
        if most <= 1:
            break
        level = (done.where("open").withColumn("node", F.floor(F.col("node") / GROUP_ROWS))
                 .withColumn("groups", F.ceil(F.col("groups") / GROUP_ROWS)))
        most = -(-most // GROUP_ROWS)
    counted = settled.select("key", (F.col("base") + F.col("part")).cast("int").alias("copies"))
    return counted.union(units.where("not coalesce(words > 0, false)").select("key", F.lit(0)))


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source's row in ``sources``; null is a source too."""
    named = sources.withColumnRenamed("source", "named")
    return rows.join(bounded_broadcast(named, BROADCAST_ROWS), F.expr("source <=> named")).drop("named")


def mix_plan(docs: DataFrame) -> DataFrame:
    """(key, doc_id, source, size, source_size, target, copies) per row of ``docs`` (doc_id, text, source, ...).

    Size is the number of words; a null text has none.  ``key`` identifies a
    row by doc_id and text.  Repeated rows get the same number of copies.
    A null source is a source of its own.
    """
    rows = written(docs.select(F.xxhash64("doc_id", "text", "source").alias("key"), "doc_id", "source",
                               F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")),
                   "document-sizes")
    sources = source_targets(cycled_weights(rows.groupBy("source").agg(F.sum("size").alias("source_size"))))
    sources = written(sources, "source-targets")
    units = rows.groupBy("key", "source").agg(F.sum("size").alias("words"))
    units = (_with_source(units, sources)
             .select("key", "source", "words", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("copies")))
    return (_with_source(rows.join(whole_copies(units), "key"), sources)
            .select("key", "doc_id", "source", "size", "source_size", "target", "copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it; untaken rows are gone."""
    copies = mix_plan(docs).where("copies > 0").select("key", "copies").distinct()
    keep = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns)])
    rows = docs.select(keep.alias("row"), F.xxhash64("doc_id", "text", "source").alias("key"))
    taken = (rows.join(bounded_broadcast(copies, BROADCAST_ROWS), "key")
             .select("row", F.explode(F.sequence(F.lit(1), "copies"))))
    return taken.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(docs.columns)])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document, with its source's size and target."""
    plan = mix_plan(read_table(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "source", "copies")
