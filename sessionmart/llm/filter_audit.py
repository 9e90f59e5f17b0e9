"""Shows how document filters overlap, for every order in which they can run.

Five filters judge a text on its own (too few words, repeated words, capitals,
symbols, a copy of an earlier text).  What one of them removes depends on those
that ran before it, so the audit counts every order.  Documents are first
reduced to cells: all that fail the same filters in the same part count alike,
which leaves at most 32 cells a part, however many documents there are.  Each
cell is then folded through the array of orders, and the cells' effects are
added up element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import bound, stored

#: White space between words, as a regular expression.
SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 100
MIN_PERCENT_DISTINCT = 80
MAX_PERCENT_CAPITALS = 10
SYMBOLS = r"[#$%&*|]"

#: The filters' letters, in the order of their conditions below; E marks copies.
FILTERS = "ABCDE"
#: What is counted for each order and step.
EFFECTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_by_text(text: Column) -> Column:
    """Letters of the filters A to D that a text fails, as one string."""
    words = F.array_remove(F.split(text, SPACE), "")
    sizes = bound(words, lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    few = bound(sizes, lambda n: F.concat(
        F.when(n["all"] < MIN_WORDS, "A").otherwise(""),
        F.when(100 * n["distinct"].cast("long") < MIN_PERCENT_DISTINCT * n["all"], "B").otherwise("")))
    capitals = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    return F.concat(
        few,
        F.when(100 * capitals > MAX_PERCENT_CAPITALS * F.char_length(text), "C").otherwise(""),
        F.when(text.rlike(SYMBOLS), "D").otherwise(""))


def cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, docs, good, toxic``: documents of each part by the filters they fail."""
    text = F.coalesce("text", F.lit(""))
    judged = stored(docs.select(
        F.col("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), failed_by_text(text).alias("failed")), "filter-verdicts")
    # Joined on digest and id together, so a text with many copies is spread over all tasks.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    copied = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (judged.join(firsts, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
            .groupBy("part", F.concat("failed", F.when(copied, "E").otherwise("")).alias("failed"))
            .agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def _one_order(order: Column) -> Column:
    """A cell's effects at each step of an order, folded from the first filter to the last."""
    nothing = F.lit(0).cast("long")

    def step(done: Column, number: Column) -> Column:
        letter = F.substring(order, number, F.lit(1))
        fails = F.contains("failed", letter)
        here, again = fails & ~done["gone"], fails & done["gone"]
        weigh = lambda condition, weight: F.when(condition, F.col(weight)).otherwise(nothing)
        effects = F.struct(
            order.alias("filter_order"), number.alias("step"),
            weigh(~fails & ~done["gone"], "docs").alias("kept"), weigh(here, "docs").alias("removed"),
            weigh(again, "docs").alias("redundant"), weigh(F.col("failed") == letter, "docs").alias("unique_fails"),
            weigh(here, "good").alias("good_lost"), weigh(here, "toxic").alias("toxic_lost"))
        return F.struct((done["gone"] | fails).alias("gone"), F.concat(done["steps"], F.array(effects)).alias("steps"))

    empty = F.array().cast("array<struct<filter_order:string,step:int," + ",".join(f"{e}:bigint" for e in EFFECTS) + ">>")
    return F.aggregate(F.sequence(F.lit(1), F.lit(len(FILTERS))),
                       F.struct(F.lit(False).alias("gone"), empty.alias("steps")), step, lambda done: done["steps"])


def _added(one: Column, other: Column) -> Column:
    return F.zip_with(one, other, lambda a, b: F.struct(
        a["filter_order"].alias("filter_order"), a["step"].alias("step"), *[(a[e] + b[e]).alias(e) for e in EFFECTS]))


def filter_effects(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does in every order, for each part of ``docs(doc_id, text, lang)``.

    One row for each ``part`` (a language; null counts as an empty one),
    ``filter_order`` (letters, applied left to right) and ``step``.  ``kept``:
    documents left after the step; ``removed``: taken out by it; ``redundant``:
    failing its filter, but gone before; ``unique_fails``: failing only its
    filter; ``good_lost`` and ``toxic_lost``: removed ones that
    ``labels(doc_id, quality, toxic)`` mark so; ``shapley``: what its filter
    removes in all orders together.

    Null texts count as empty ones.  A document without an id is never a copy,
    and rows that repeat an id are no copies of each other.  Of repeated labels
    any mark counts.  Texts may be of any length; an empty table has no rows.
    """
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    effects = cells(docs, labels).withColumn("effects", F.flatten(F.transform(orders, _one_order)))
    # At most 32 cells a part are gathered.
    total = effects.groupBy("part").agg(F.collect_list("effects").alias("all")).select("part", F.inline(F.aggregate(
        F.slice("all", 2, 31), F.col("all")[0], _added)))
    letter = F.substring("filter_order", F.col("step"), F.lit(1)).alias("letter")
    shares = total.groupBy("part", letter).agg(F.sum("removed").alias("shapley"))
    return total.withColumn("letter", letter).join(shares, ["part", "letter"]).select(
        "part", "filter_order", "step", *EFFECTS, "shapley")
