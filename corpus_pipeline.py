"""From raw documents to packed training sequences.

Documents in no clear language and of low quality go first, then near-duplicates;
what is left is mixed to target weights and packed. Every stage is written as
Parquet before the next one reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.llm.language import keep_clear_language
from tablelab.llm.packing import pack_documents
from tablelab.llm.quality_trees import keep_good_quality
from tablelab.llm.queries import VOCABULARY
from tablelab.llm.simhash import drop_near_duplicates
from tablelab.llm.source_mix import mixed_documents
from tablelab.llm.tokens import tokenizer_file
from tablelab.sources.storage import write_new_table
from tablelab.sources.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_clear_language(docs)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_quality(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file(VOCABULARY))


STAGES = [
    ("language ID", language_id),
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; returns the pieces with their places in the sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_new_table(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
