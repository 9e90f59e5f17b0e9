"""Finds benchmark passages in training documents, with some words replaced or not.

Spaced seeds make the first contact.  A mask such as ``1101011`` hashes the
words under its ones and ignores those under its zeros, so a window still
matches after a word under a zero was replaced.  Around each hit the document
and the benchmark item are laid side by side and compared word by word.

Words are runs of letters, marks and digits in lower case; punctuation and
layout do not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import likely_in, split_likely, stored

#: Compared (1) and ignored (0) word positions of a window.
MASKS = ("1101011", "11100011")
#: Words compared around a hit; a shorter item is compared whole.
WINDOW = 24
#: Share of the compared words that must agree, in percent.
AGREEMENT = 80
#: Benchmark seeds that are broadcast at once (about 40 bytes each); a larger
#: benchmark is searched in several parts.
BROADCAST_SEEDS = 1_000_000


def _words(text: Column) -> Column:
    """One hash for each word of a text (null: none)."""
    found = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")
    return F.transform(found, lambda w: F.xxhash64(w))


def _seeds(words: str, masks: tuple[str, ...]) -> Column:
    """The hashes of all masks at each position: masks of position 0, then of 1, and so on.

    Positions past the end count as missing, so the last windows have hashes of
    their own that only meet the end of another text.
    """
    def at(i: Column) -> Column:
        return F.array(*[F.xxhash64(F.lit(number), *[F.get(F.col(words), i + k) for k, bit in enumerate(mask) if bit == "1"])
                         for number, mask in enumerate(masks)])

    positions = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1)).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(positions, at))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS, window: int = WINDOW,
                       agreement: int = AGREEMENT, broadcast_seeds: int = BROADCAST_SEEDS) -> DataFrame:
    """``doc_id, text_hash, item_id, agreement``: one row for each document and benchmark item found in it.

    ``docs`` needs ``doc_id, text`` and ``benchmark`` ``item_id, text``; other
    columns are ignored.  ``agreement`` is the best percentage of equal words
    around a hit.  Items with fewer words than the longest mask would match
    ordinary prose and are not searched for; nor are null or empty texts.
    Repeated rows give one row, and a null ``doc_id`` or ``item_id`` is kept.
    """
    longest = max(map(len, masks))
    items = benchmark.select("item_id", F.xxhash64("text").alias("item"), _words(F.col("text")).alias("item_words")).where(
        F.size("item_words") >= longest)
    seeds = items.select("item", F.size("item_words").alias("length"), _seeds("item_words", masks).alias("seeds")).select(
        "item", "length", F.posexplode_outer("seeds").alias("n", "seed")).select(
        "item", "length", F.floor(F.col("n") / len(masks)).cast("int").alias("item_at"), "seed").where(
        F.col("item_at") <= F.col("length") - longest).distinct()
    parts = max(1, -(-seeds.count() // broadcast_seeds))

    # The outer form keeps the optimizer from testing for empty arrays before the
    # projections, where it would compute the words anew for every position.
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    found = found.select("doc_id", "text_hash", _seeds("words", masks).alias("seeds")).select(
        "doc_id", "text_hash", F.posexplode_outer("seeds").alias("n", "seed"))
    # Windows start at every half window, so a hit lies wholly in one of them.
    half = window // 2
    item_from = F.greatest(F.lit(0), F.least(F.floor(F.col("item_at") / half).cast("int") * half, F.col("length") - window))
    doc_from = F.floor(F.col("n") / len(masks)).cast("int") - F.col("item_at") + item_from
    hits = None
    for part in range(parts):
        some = seeds.where(F.pmod(F.col("seed"), F.lit(parts)) == part) if parts > 1 else seeds
        met = found.join(F.broadcast(some), "seed").select(
            "doc_id", "text_hash", "item", item_from.alias("item_from"), doc_from.alias("doc_from"))
        hits = met if hits is None else hits.union(met)
    hits = stored(hits.distinct().groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("item", "item_from", "doc_from")).alias("hits")), "seed-hits")

    texts = likely_in(docs.select("doc_id", "text"), hits).withColumnRenamed("doc_id", "id")
    beside = hits.join(texts, hits["doc_id"].eqNullSafe(texts["id"]) & (hits["text_hash"] == F.xxhash64("text"))).select(
        "doc_id", "text_hash", "hits", _words(F.col("text")).alias("words")).select(
        "doc_id", "text_hash", "words", F.inline("hits")).join(items, "item")
    compared = F.least(F.size("item_words"), F.lit(window))
    equal = F.size(F.filter(F.sequence(F.lit(0), compared - 1), lambda i: F.get(
        "words", F.col("doc_from") + i) == F.get("item_words", F.col("item_from") + i)))
    return beside.select("doc_id", "text_hash", "item_id", (100 * equal / compared).alias("agreement")).where(
        F.col("agreement") >= agreement).groupBy("doc_id", "text_hash", "item_id").agg(F.max("agreement").alias("agreement"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns."""
    found = stored(benchmark_passages(docs, benchmark, **settings), "leaks")
    clean, others = split_likely(docs, found)
    return clean.union(others.join(found, others["doc_id"].eqNullSafe(found["doc_id"])
                                   & (F.xxhash64(others["text"]) == found["text_hash"]), "left_anti"))
