"""One function per corpus job: ``(spark, tables_dir) -> DataFrame``.

Each applies one operator of this package to a whole table of ``tables_dir``
and derives from its output the columns named in the function's docstring.
"""

from __future__ import annotations

import secrets
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.warehouse import table_path
from .decontamination import benchmark_passages
from .domain_relevance import cross_entropy_difference
from .filter_audit import filter_effects
from .passages import shared_passages
from .pseudonyms import pseudonymized
from .secret_scan import BASE_RULES, secret_spans
from .shingle_join import near_duplicate_groups
from .source_divergence import source_divergence
from .source_mix import draw_mix, measured
from .text_quality import prose_verdicts
from .token_counts import rank_file, section_tokens
from .toxicity import toxicity_scores

#: Setting that holds the secret key of the pseudonyms, as text.
PSEUDONYM_KEY = "spark.sessionmart.pseudonymKey"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def comparison_sql(name: str) -> str:
    """A statement of this folder that states a query's result in plain SQL; the tests run it beside the query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents grouped where 3-word shingles overlap by 90%."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle=3, percent=90)


def documents_with_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, item_id, agreement``: every benchmark item found in a document, also with words replaced."""
    found = benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.groupBy("doc_id", "item_id").agg(F.max("agreement").alias("agreement"))


def prose_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances to the corpus's languages and the verdict for every document (see ``prose_verdicts``)."""
    return prose_verdicts(_table(spark, tables_dir, "documents"))


def training_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: how many words of each document the training mix takes."""
    docs = _table(spark, tables_dir, "documents")
    drawn = draw_mix(docs.select("doc_id", *measured(docs)))
    return drawn.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("shards")).alias("taken"), "shards")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: a fifth of the labels is held out of training, by a hash of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    scores = toxicity_scores(_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def relevance_to_good_prose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-entropies of every document under a model of those labelled good and one of all (see ``domain_relevance``)."""
    docs = _table(spark, tables_dir, "documents")
    good = _table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    return cross_entropy_difference(docs, good)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, with their places in both (see ``shared_passages``)."""
    return shared_passages(_table(spark, tables_dir, "documents"))


def pseudonym_key(spark: SparkSession) -> bytes:
    """The session's key; without one, a new key that nobody keeps, so no pseudonym can be undone."""
    key = spark.conf.get(PSEUDONYM_KEY, None)
    return key.encode() if key else secrets.token_bytes(32)


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, text, n_replaced``: every document with pseudonyms for personal data."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymized(docs, pseudonym_key(spark), count="n_replaced")


def tokens_by_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document's opening line, body and closing line (see ``section_tokens``)."""
    return section_tokens(_table(spark, tables_dir, "documents"), rank_file())


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes, in each of their 120 orders (see ``filter_effects``)."""
    return filter_effects(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def sources_compared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's word use is from the others of its language, and by which terms (see ``source_divergence``)."""
    return source_divergence(_table(spark, tables_dir, "documents"))


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans``: secrets of every document.

    ``spans`` lists all of them as ``kind:start:end`` (see ``secret_spans``);
    ``base_sha256`` is the digest of such a list of the three base kinds alone.
    """
    base = [rule.kind for rule in BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    found = secret_spans(_table(spark, tables_dir, "documents")).withColumnRenamed("spans", "found")
    return found.select("doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base],
                        F.sha2(listed(of_kind(*base)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
