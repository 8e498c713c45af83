"""Exact duplicate texts, found with a Bloom filter of repeated hashes.

The first pass hashes every text to two places of a fixed-size bit table and
sets the places that at least two rows hit.  The second pass looks each row
up in it.  A row with a place nobody else hit has a text of its own and
passes straight through; only the others are shuffled and grouped.  The
filter never misses a repeated text.  Once it fills up it lets more single
rows into the shuffle, which costs time but changes no result.

Everything is built-in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpacer.llm.corpus import read_table, written

#: The filter has 4096 pages of 32768 bits: at most 16 MB, whatever the input.
PAGES, PAGE_BITS = 4096, 32768


def _places(key: Column) -> tuple[Column, Column, Column]:
    """The page of a hash and its two bit positions there."""
    return (F.pmod(key, F.lit(PAGES)).cast("int"),
            F.pmod(F.shiftrightunsigned(key, 12), F.lit(PAGE_BITS)).cast("long"),
            F.pmod(F.shiftrightunsigned(key, 27), F.lit(PAGE_BITS)).cast("long"))


def repeated_places(keys: DataFrame) -> DataFrame:
    """(page, bits): the places that two or more rows of ``keys`` (key) hit."""
    page, first, second = _places(F.col("key"))
    hits = keys.select(page.alias("page"), F.explode(F.array_distinct(F.array(first, second))).alias("bit"))
    return (hits.groupBy("page", "bit").agg(F.count("*").alias("n")).where("n > 1")
            .groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")))


def mark_possibly_repeated(rows: DataFrame, filter_table: DataFrame) -> DataFrame:
    """``rows`` (key, ...) with ``repeated``: false only where no other row has the key."""
    page, first, second = _places(F.col("key"))

    def hit(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        return F.pmod(F.floor(byte / F.pow(F.lit(2), bit % 8)), F.lit(2)) == 1

    return (rows.withColumn("page", page).join(F.broadcast(filter_table), "page", "left")
            .withColumn("repeated", F.coalesce(hit(first) & hit(second), F.lit(False))).drop("page", "bits"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) per row of ``docs`` (doc_id, text, ...).

    Texts are equal when identical; a null text counts as empty.  The row
    with the largest doc_id of a group stays.  Repeated rows with that doc_id
    are all marked as kept and all count in group_size.  Rows without doc_id
    stay only if the whole group has none; keep_id is then null.
    """
    sha = F.sha2(F.coalesce("text", F.lit("")), 256)
    rows = written(docs.select("doc_id", sha.alias("text_sha256"))
                   .withColumn("key", F.xxhash64("text_sha256")), "text-hashes")
    marked = mark_possibly_repeated(rows, repeated_places(rows))
    single = marked.where("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    several = marked.where("repeated").select("doc_id", "text_sha256")
    groups = several.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    grouped = several.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")
    return single.union(grouped).select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text: the one with the largest doc_id.

    A null text counts as empty.  Among repeated rows with the same text and
    doc_id, one stays.  Rows whose text is certainly their own are not shuffled.
    """
    mine = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns)])
    rows = docs.select(mine.alias("row"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"), "doc_id")
    keyed = rows.withColumn("key", F.xxhash64("sha"))
    marked = mark_possibly_repeated(keyed, repeated_places(keyed.select("key")))
    several = marked.where("repeated")
    ranked = several.select("sha", F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"),
                                            F.xxhash64("row").alias("tie")).alias("rank"), "row")
    best = ranked.groupBy("sha").agg(F.max("rank").alias("rank"))
    stay = ranked.join(best, ["sha", "rank"], "left_semi").dropDuplicates(["sha"]).select("row")
    kept = marked.where("not repeated").select("row").union(stay)
    return kept.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(docs.columns)])


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate groups of all documents."""
    return duplicate_groups(read_table(spark, root, "documents"))
