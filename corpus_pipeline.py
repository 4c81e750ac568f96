"""Turns raw documents into packed training sequences.

Each stage takes the documents that the one before it kept. ``run`` writes
every stage's result to the shared folder and goes on from there, so a lost
executor repeats at most a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fabscope.llm import decontamination, packing, quality_classifier, quality_rules, simhash
from fabscope.llm.common import load, stored, tokenizer_file


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return quality_classifier.keep_good(docs, load(spark, sf_dir, "labels"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality_rules.keep_by_rules(docs, load(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_overlap(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that share no passage with the benchmark."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of the documents into sequences; one row per piece."""
    return packing.pack(docs, tokenizer_file(packing.TOKENIZER))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_overlap),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents through all stages."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
