"""Prepare a collection of documents for language-model training.

The stages run in order; each one's result is written and read again, so a
lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.llm import jobs, near_duplicates, quality_rules, secret_links, source_mixing
from wattwise.llm.texts import read, stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that break the fixed rules or those learned from the quality labels."""
    rules = quality_rules.learn_rules(quality_rules.labelled_measures(docs, read(spark, sf_dir, "labels")))
    return docs.where(quality_rules.passes(rules, F.col("text")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts, and count the characters anew."""
    return secret_links.redacted(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and shuffle documents so that small sources weigh more."""
    return source_mixing.mix_sources(docs, source_mixing.tempered_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return jobs.packed_tokens(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("secrets", mask_secrets),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
