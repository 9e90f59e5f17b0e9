"""Mixes document sources to target weights and deals the mix to output shards.

The mix is planned on counts, never on documents:

1. Each source gets a target in words from its weight, at most ``most_repeats``
   times its own words; what a small source cannot take goes to the others.
2. A keyed hash puts each source's documents into a random order, which is cut
   into blocks of about equal word counts.  A source is drawn block by block:
   whole passes first, then a last pass that ends where the target is met.
3. A splitting tree hands the exact number of drawn blocks of every source to
   the shards: each node draws the left half's share from a multivariate
   hypergeometric distribution, and the right half gets the rest.
4. Every shard then takes its own, disjoint run of each source's blocks, and
   its documents are shuffled within the shard.

Everything is hashed from a seed, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Blocks in a shard: more blocks mix finer and make a longer plan.
BLOCKS_PER_SHARD = 64
#: Documents that may be taken out of order to come closer to a target.
MOST_EXTRAS = 8


def word_count(text: Column) -> Column:
    """Number of words of a text (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_repeats: int) -> DataFrame:
    """``source, source_no, source_size, target`` from rows of ``source, size``.

    Sources are few next to documents; only their totals meet in one window.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    rows = totals.withColumn("source_no", number).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1)).withColumn(
        "most", F.col("source_size") * most_repeats).withColumn("full_at", F.col("most") / F.col("weight"))
    # Sources fill up in the order of full_at; the level at which the first one
    # does not is the number of words that each unit of weight gets.
    everything = Window.partitionBy()
    before = Window.orderBy("full_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    rows = rows.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(everything))
    target = F.least(F.col("most").cast("double"), F.col("level") * F.col("weight"))
    return rows.select("source", "source_no", "source_size", target.alias("target"))


def _block(key: Column, blocks: Column) -> Column:
    """The block of a hashed key: equal, ordered ranges of the 64-bit keys."""
    at = F.floor((key.cast("double") / 2.0 ** 64 + 0.5) * blocks)
    return F.least(at, blocks - 1).cast("long")


def _last_pass(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Where each source's last, partial pass ends.

    ``end_block`` is the block in which the target is met.  In it, documents
    are taken up to ``end_key``, and ``extra_keys`` are a few others, the largest
    first, that fit into the words still missing.
    """
    of_source = Window.partitionBy("source_no")
    blocks = (sizes.join(sources, sizes.source.eqNullSafe(sources.source)).where("rest > 0")
              .groupBy("source_no", _block(F.col("key"), F.col("blocks")).alias("block"))
              .agg(F.sum("size").alias("words"), F.first("rest").alias("rest")))
    run = of_source.orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    ends = (blocks.withColumn("room", F.col("rest") - F.sum("words").over(run) + F.col("words"))
            .where("room > 0").groupBy("source_no").agg(F.max_by(F.struct("block", "room"), "block").alias("end")))
    ends = stored(ends.select("source_no", F.col("end.block").alias("end_block"), F.col("end.room").alias("room")),
                  "mix-ends")
    named = sources.select("source", "source_no", "blocks").join(ends, "source_no")
    inside = (sizes.join(named, sizes.source.eqNullSafe(named.source))
              .where(_block(F.col("key"), F.col("blocks")) == F.col("end_block"))
              .groupBy("source_no", "key").agg(F.sum("size").alias("size"), F.first("room").alias("room")))
    reached = F.sum("size").over(of_source.orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    inside = inside.withColumn("reached", reached).withColumn("fits", F.col("reached") <= F.col("room"))
    gap = F.col("room") - F.coalesce(F.max(F.when(F.col("fits"), F.col("reached"))).over(of_source), F.lit(0))
    rest = F.when(~F.col("fits") & (F.col("size") > 0) & (F.col("size") <= F.col("gap")), F.struct("size", "key"))

    def fill(state: Column, x: Column) -> Column:
        takes = (x["size"] <= state["gap"]) & (F.size(state["keys"]) < MOST_EXTRAS)
        return F.struct(F.when(takes, state["gap"] - x["size"]).otherwise(state["gap"]).alias("gap"),
                        F.when(takes, F.concat(state["keys"], F.array(x["key"]))).otherwise(state["keys"]).alias("keys"))

    keys = inside.withColumn("gap", gap).groupBy("source_no").agg(
        F.max(F.when(F.col("fits"), F.col("key"))).alias("end_key"), F.first("gap").alias("gap"),
        F.sort_array(F.collect_list(rest), asc=False).alias("rest"))
    start = F.struct("gap", F.array().cast("array<bigint>").alias("keys"))
    keys = keys.select("source_no", "end_key", F.aggregate("rest", start, fill)["keys"].alias("extra_keys"))
    return ends.join(keys, "source_no", "left")


def _hypergeometric(drawn: Column, total: Column, capacity: Column, *seeds: Column) -> Column:
    """How many of ``drawn`` blocks land among ``capacity`` places out of ``total``.

    Places the blocks one by one, each with the chance that is left, which is
    the distribution itself; the work is one step for each block, not for each document.
    """
    def place(state: Column, i: Column) -> Column:
        chance = F.xxhash64(*seeds, i).cast("double") / 2.0 ** 64 + 0.5
        hit = F.when(chance * state["total"] < state["capacity"], F.lit(1)).otherwise(F.lit(0)).cast("long")
        return F.struct((state["total"] - 1).alias("total"), (state["capacity"] - hit).alias("capacity"),
                        (state["got"] + hit).alias("got"))

    start = F.struct(total.cast("long").alias("total"), capacity.cast("long").alias("capacity"),
                     F.lit(0).cast("long").alias("got"))
    placed = F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(drawn, F.lit(1).cast("long"))), start, place)
    return F.when(drawn > 0, placed["got"]).otherwise(F.lit(0).cast("long"))


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """``shard, source_no, n``: the blocks of ``quotas(source_no, n)`` that each shard takes.

    Column sums are the quotas exactly, and shards differ by at most one block
    for each level of the tree.
    """
    count = F.col("n").cast("long").alias("n")
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("source_no", count))).alias("quotas")).select(
        F.lit(0).alias("low"), F.lit(shards).alias("high"), "quotas")
    nothing = F.array().cast("array<struct<source_no:int,n:bigint>>")
    for _ in range((shards - 1).bit_length()):
        middle = F.expr("low + (high - low) div 2").cast("int")
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q["n"])
        room = F.floor(F.col("total") * (middle - F.col("low")) / (F.col("high") - F.col("low")))

        def share(state: Column, quota: Column) -> Column:
            got = _hypergeometric(quota["n"], state["total"], state["room"],
                                  F.lit(seed), F.col("low"), F.col("high"), quota["source_no"])
            return F.struct((state["total"] - quota["n"]).alias("total"), (state["room"] - got).alias("room"),
                            F.concat(state["left"], F.array(F.struct(quota["source_no"].alias("source_no"),
                                                                     got.alias("n")))).alias("left"))

        start = F.struct(F.col("total"), F.col("room"), nothing.alias("left"))
        nodes = nodes.withColumn("total", total).withColumn("room", room.cast("long")).withColumn(
            "left", F.aggregate("quotas", start, share)["left"])
        rest = F.zip_with("quotas", "left", lambda q, x: F.struct(q["source_no"].alias("source_no"),
                                                                 (q["n"] - x["n"]).alias("n")))
        nodes = nodes.select(F.inline(F.array(
            F.struct(F.col("low"), middle.alias("high"), F.col("left").alias("quotas")),
            F.struct(middle.alias("low"), F.col("high"), rest.alias("quotas"))))).where("high > low")
    return nodes.select(F.col("low").alias("shard"), F.inline("quotas"))


def draw_mix(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most_repeats: int = 2,
             shard_words: int = 8_000_000, seed: int = 17) -> DataFrame:
    """``rows`` with ``source_size, target, shards``: the shards that take each row, once for each time it is taken.

    ``rows`` needs ``source``, ``size`` (words) and ``key`` (a hash that differs
    between rows; rows with one key are taken together).  A null source is a
    source of its own.  Without rows or words nothing is drawn.
    """
    sizes = stored(rows.select("source", "size", "key"), "mix-sizes")
    sources = stored(source_targets(sizes, weights, share, most_repeats), "mix-targets")
    wanted = sources.agg(F.sum("target")).first()[0] or 0
    shards = max(1, round(wanted / shard_words))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("blocks", F.greatest(
        F.lit(1), F.ceil(F.col("source_size") * BLOCKS_PER_SHARD / shard_words)).cast("long")).withColumn(
        "passes", passes.cast("long")).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    sources = stored(sources.join(_last_pass(sizes, sources), "source_no", "left"), "mix-sources")

    drawn = F.col("passes") * F.col("blocks") + F.coalesce(F.col("end_block") + 1, F.lit(0))
    dealt = stored(split_quotas(sources.select("source_no", drawn.alias("n")), shards, seed), "mix-shards")
    run = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    blocks = (dealt.withColumn("end", F.sum("n").over(run)).where("n > 0")
              .select("shard", "source_no", F.explode(F.expr("sequence(end - n, end - 1)")).alias("draw"))
              .join(sources.select("source_no", "blocks"), "source_no")
              .groupBy("source_no", F.expr("draw % blocks").alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct(F.expr("draw div blocks").alias("pass"), "shard"))).alias("draws")))

    known = rows.join(sources.withColumnRenamed("source", "source_name"),
                      F.col("source").eqNullSafe(F.col("source_name"))).withColumn(
        "block", _block(F.col("key"), F.col("blocks")))
    in_last = ((F.col("block") < F.col("end_block")) | (F.col("key") <= F.col("end_key"))
               | F.array_contains("extra_keys", F.col("key")))
    taken = F.filter("draws", lambda x: (x["pass"] < F.col("passes")) | F.coalesce(in_last, F.lit(False)))
    return known.join(blocks, ["source_no", "block"], "left").select(
        *[known[c] for c in rows.columns], "source_size", "target",
        F.coalesce(F.transform(taken, lambda x: x["shard"]), F.array().cast("array<int>")).alias("shards"))


def measured(docs: DataFrame, seed: int = 17) -> list[Column]:
    """The columns that ``draw_mix`` needs, from documents with ``doc_id, text, source``."""
    return [F.col("source").cast("string").alias("source"), word_count(docs["text"]).alias("size"),
            F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]).alias("key")]


def mixed_documents(docs: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """The training mix: the columns of ``docs`` and ``shard``, one row for each time a document is taken.

    A shard's rows lie together in one partition, in random order.  ``docs``
    may have further columns of any name; one called ``shard`` is replaced.
    """
    docs = docs.drop("shard")
    rows = docs.select(F.struct("*").alias("doc"), *measured(docs, seed))
    drawn = draw_mix(rows, seed=seed, **settings)
    copies = drawn.select("doc", "key", F.posexplode("shards").alias("copy", "shard"))
    return (copies.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "key", "copy"))
            .select("doc.*", "shard"))
