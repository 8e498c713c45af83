"""A training corpus in five steps: good documents, without copies, mixed by source, packed into sequences.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps;
the last returns the packed pieces.  ``run`` writes every stage's result as
Parquet in the cluster's shared folder and reads it back for the next one,
so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpacer.llm.corpus import read_table, written
from adpacer.llm.exact_duplicates import drop_exact_duplicates
from adpacer.llm.mixing import mixed_documents
from adpacer.llm.near_duplicates import keep_one_of_each_group
from adpacer.llm.packing import pack
from adpacer.llm.quality import keep_good_documents
from adpacer.llm.tokenization import tokenizer_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model, learned from ``labels``, rejects."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source's words come near its target."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the corpus that the stages make of ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
