"""Prepares the documents table for training, one stage after another.

Each stage reads what the one before it wrote:

1. ``toxicity``: documents that read as toxic go.
2. ``near_duplicates``: of documents that share most of their text one stays.
3. ``decontamination``: documents with a benchmark passage go.
4. ``pseudonyms``: personal data is replaced by pseudonyms of the same format.
5. ``source_mix``: sources are mixed to their weights and dealt to shards.

All but the last return the columns of ``documents``; the last adds ``shard``
and repeats a document for each time that the mix takes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionmart.llm.decontamination import without_benchmark
from sessionmart.llm.pseudonyms import pseudonymized
from sessionmart.llm.queries import pseudonym_key
from sessionmart.llm.shingle_join import without_near_duplicates
from sessionmart.llm.source_mix import mixed_documents
from sessionmart.llm.tables import stored
from sessionmart.llm.toxicity import without_toxic
from sessionmart.sources.warehouse import table_path


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops toxic documents; learns from all labels."""
    return without_toxic(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its 5-word shingles."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def pseudonyms(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts."""
    return pseudonymized(docs, pseudonym_key(spark))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mixes the sources and deals them to shards."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("pseudonyms", pseudonyms),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next one starts."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
