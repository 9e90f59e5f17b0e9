"""Compares the word use of the sources of a corpus, language by language.

Every source of a language is a row of a sparse matrix, with one column for each
common term.  The distance of two rows is summed as in a sparse matrix product
by rows: a source goes through its own terms, looks each up in an index that
lists the term's other sources, and adds to one accumulator for each of them.
Work follows the terms that sources share, and no pair of postings is written.

Terms that a source lacks still have a small share there.  Each sum therefore
starts from the two sources' shares of an absent term, and is corrected for the
terms that one or both of them hold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import in_small_batches, stored

#: Documents of a language that must hold a term for it to count.
LEAST_DOCUMENTS = 30
#: Added to each count, so that an absent term has a share too.
SMOOTHING = 5
#: Shares are whole numbers of this part of one.
SCALE = 1_000_000_000
#: Terms that set a source apart from its language, at most.
TOP_TERMS = 50
#: Terms a task holds before it passes its counts on.
TERMS_IN_MEMORY = 400_000
#: Rows of the index that one task scatters at a time.
BLOCK_POSTINGS = 1_000_000

GROUP = ["lang", "source"]


def _fold_table() -> bytes:
    """Each byte of UTF-8 as part of a term in lower case, or as a space between terms."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for letter in b"abcdefghijklmnopqrstuvwxyz":
        table[letter] = table[letter - 32] = letter
    return bytes(table)


_FOLD = _fold_table()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group.  The empty term marks that a group exists."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in held.items():
            terms = list(uses)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(terms, pa.binary()), pa.array([uses[t] for t in terms], pa.int64()),
                 pa.array([docs[t] for t in terms], pa.int64())], ["lang", "source", "term", "n", "docs"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            uses, docs = held.setdefault((lang.as_py(), source.as_py()), (Counter({b"": 0}), Counter()))
            terms = text.as_py().translate(_FOLD).split()
            uses.update(terms)
            docs.update(set(terms))
        if sum(len(uses) for uses, _ in held.values()) > TERMS_IN_MEMORY:
            yield from rows()
    yield from rows()


def term_index(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The common terms of each language with their sources, and all groups.

    The index has ``lang, term, source, n, lang_n``; the groups have ``lang, source``.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in GROUP],
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = stored(in_small_batches(texts).mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
                    .groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    by_term = Window.partitionBy("lang", "term")
    index = (counts.where("term <> X''")
             .withColumn("lang_docs", F.sum("docs").over(by_term)).withColumn("lang_n", F.sum("n").over(by_term))
             .where(F.col("lang_docs") >= LEAST_DOCUMENTS).select("lang", "term", "source", "n", "lang_n"))
    return stored(index, "term-index"), counts.where("term = X''").select(*GROUP)


def _share(count: str, total: str) -> Column:
    """The smoothed share of a term among ``terms`` terms, exact for any count; 0 where there is no term."""
    whole = F.lit(SCALE).cast("decimal(10,0)") * (F.col(count) + SMOOTHING).cast("decimal(19,0)")
    of = (F.col(total) + SMOOTHING * F.col("terms")).cast("decimal(19,0)")
    return F.when(F.col("terms") > 0, 1 + F.call_function("div", whole, of)).otherwise(0)


def _with_totals(groups: DataFrame, index: DataFrame) -> DataFrame:
    """Each group with its language's terms, both totals, its share of an absent term, and blocks of the index."""
    own = index.groupBy(*GROUP).agg(F.sum("n").alias("total"), F.count("*").alias("postings"))
    terms = index.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    whole = own.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("postings").alias("postings"))
    zero = F.lit(0).cast("long")
    return stored(
        groups.join(own.drop("postings"), GROUP, "left").join(whole.join(terms, "lang"), "lang", "left")
        .select(*GROUP, *[F.coalesce(c, zero).alias(c) for c in ("total", "lang_total", "terms")], zero.alias("none"),
                F.greatest(F.lit(1), F.ceil(F.coalesce("postings", zero) / BLOCK_POSTINGS)).cast("int").alias("blocks"))
        .withColumn("absent", _share("none", "total")).drop("none"), "source-totals")


def _against(shares: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each of ``others``, the sum of its distances to all shares."""
    shares = np.sort(shares)
    sums = np.concatenate(([0], np.cumsum(shares)))
    below = np.searchsorted(shares, others)
    return others * (2 * below - len(shares)) + sums[-1] - 2 * sums[below]


def _scatter(postings: pa.Table, peers: pa.Table) -> pa.Table:
    """Distances between a language's sources over one block of its terms.

    The distance of two sources is what the rows of both give for the pair
    together: each its own terms against the other's absent share, and the one
    that comes first also the corrections for terms in both.
    """
    names, places = np.unique(np.array(peers.column("source").to_pylist(), object), return_inverse=True)
    absent = np.empty(len(names), np.int64)
    absent[places] = peers.column("absent").to_numpy()
    place = {name: i for i, name in enumerate(names)}
    peer = np.array([place[s] for s in postings.column("source").to_pylist()], np.int64)
    term = np.unique(np.array(postings.column("term").to_pylist(), object), return_inverse=True)[1]
    order = np.lexsort((peer, term))  # the index: postings by term, those of a term by source
    peer, term, share = peer[order], term[order], postings.column("share").to_numpy()[order]
    end = np.searchsorted(term, term, side="right")
    rows = np.split(np.argsort(peer, kind="stable"), np.searchsorted(np.sort(peer), np.arange(1, len(names))))
    n_terms = len(np.unique(term))

    total = np.zeros(0, np.int64)
    found = []
    for own, mine in enumerate(rows):
        gap = np.abs(absent - absent[own])
        total = _against(share[mine], absent) - len(mine) * gap
        total[own + 1:] += n_terms * gap[own + 1:]
        later = end[mine] - mine - 1  # postings of the same term by later sources
        start = np.repeat(mine + 1 - np.concatenate(([0], np.cumsum(later)[:-1])), later) if len(mine) else mine
        at = start + np.arange(len(start))
        of, here, there = peer[at], np.repeat(share[mine], later), share[at]
        np.add.at(total, of, np.abs(here - there) - np.abs(absent[own] - there) - np.abs(here - absent[of]) + gap[of])
        found.append(total)
    size = len(names)
    one, other = np.repeat(np.arange(size), size), np.tile(np.arange(size), size)
    apart = one != other
    text = pa.array(names.tolist(), pa.string())
    return pa.table({
        "lang": pa.repeat(peers.column("lang")[0], int(apart.sum())),
        "source": text.take(pa.array(np.minimum(one, other)[apart])), "item": text.take(pa.array(np.maximum(one, other)[apart])),
        "value": pa.array(np.concatenate(found)[apart])})


def source_distances(index: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the distance of each source to each other one of its language."""
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block")
    postings = index.join(groups, GROUP).select("lang", block, "term", "source", _share("n", "total").alias("share"))
    peers = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "absent")
    pairs = postings.groupBy("lang", "block").cogroup(peers.groupBy("lang", "block")).applyInArrow(
        _scatter, "lang string, source string, item string, value long")
    sums = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return sums.select("lang", "value", F.inline(both)).select("lang", "source", "item", "value")


def telling_terms(index: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: terms that a source uses more than its language does."""
    return (index.join(groups, GROUP)
            .select(*GROUP, F.col("term").cast("string").alias("item"),
                    (_share("n", "total") - _share("lang_n", "lang_total")).alias("value"))
            .where("value > 0"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """How far the word use of each source of ``docs(text, lang, source)`` is from others.

    Terms are runs of letters and of characters beyond ASCII, with A-Z in lower
    case; those in at least ``LEAST_DOCUMENTS`` documents of a language count.
    A term's share is smoothed, so that a source without it has a small one.
    The rows have ``lang, source, part, item, value, rank``:

    * ``pair``: ``item`` is another source of the language, ``value`` the sum of
      the differences of all terms' shares, in billionths; the farthest first;
    * ``term``: ``item`` is a term that the source uses more than its language,
      ``value`` by how much; the ``TOP_TERMS`` first ones.

    Equal values are ranked by item.  Null columns count as empty text, and a
    source without terms is compared as well.  A language without common terms
    has distances of 0.  Texts may be of any length; an empty table has no rows.
    """
    index, groups = term_index(docs)
    groups = _with_totals(groups, index)
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    parts = [(part, rows.withColumn("rank", rank)) for part, rows in (
        ("pair", source_distances(index, groups)), ("term", telling_terms(index, groups)))]
    pairs, terms = [rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts]
    return pairs.union(terms.where(F.col("rank") <= TOP_TERMS))
