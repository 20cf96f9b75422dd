"""From raw documents to a training mixture: filter, deduplicate, decontaminate, redact and mix.

Every stage takes ``(spark, docs, folder)`` and returns the documents that it lets pass; ``folder``
holds the tables ``documents``, ``labels`` and ``benchmark``.  Each result is written before the
next stage reads it, so a lost executor never reaches back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.llm import decontamination, mixing, personal_data, quality, shared, simhash_dedup
from riverflow.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on the labelled ones, rejects."""
    stats = docs.select("doc_id", quality.text_statistics("text").alias("stats"))
    model = quality.fit_documents(stats, read_table(spark, folder, "labels"))
    return docs.where(model.score(quality.text_statistics("text")) >= quality.REJECT_BELOW)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; every document stays, ``n_chars`` follows the new text."""
    docs = docs.withColumn("text", personal_data.redacted("text"))
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out so that every source keeps its target weight; adds ``mix_position``."""
    return mixing.in_mixed_order(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = shared.documents(spark, folder)
    for name, stage in STAGES:
        docs = shared.stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
