"""From raw documents to packed training windows.

Each stage reads what its predecessor kept, as Parquet on the shared work folder, so a lost
executor or a failed stage repeats one stage at most.

Every stage takes tables with null ids and texts, empty and very long texts, repeated rows and ids,
extra columns of any name, and no rows at all. All but the last return the columns they were given.
Documents without a text are rejected by the first stage; of repeated rows the second keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.llm.decontamination import drop_leaking_documents
from bazaar.llm.ngram_join import keep_one_per_group
from bazaar.llm.passage_dedup import drop_repeated_passages
from bazaar.llm.quality_rules import drop_low_quality
from bazaar.llm.tables import read_table, store
from bazaar.llm.window_packing import pack_stage


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has."""
    return drop_repeated_passages(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return drop_leaking_documents(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training windows."""
    return pack_stage(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
