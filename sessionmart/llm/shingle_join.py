"""Groups of documents whose word shingles largely overlap (Jaccard join).

Two documents link when their sets of word shingles have a Jaccard similarity
of at least ``percent``/100; a group is everything reachable by links.

1. Documents with equal sets form one class, so copies cost nothing later.
2. Banded minimum hashes put classes that may link into one neighbourhood.
   The bands are chosen so that a linking pair is missed with a probability
   below ``MISS``, for any threshold.
3. Inside a neighbourhood an exact T-occurrence search decides: a partner must
   share at least T shingles, so for each document the T-1 (or fewer) longest
   inverted lists are set aside, the short ones are merged and counted, and
   the long ones are only probed by binary search for documents whose count
   can still reach T (the DivideSkip scheme).
4. A neighbourhood too large for one task takes the same search as joins: short
   lists are met by a join on the shingle, long ones by intersecting the sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .graph import components
from .tables import in_small_batches, likely_in, split_likely, stored
from .words import mix, shingle_set

#: Highest probability that a pair at the threshold shares no band.
MISS = 1e-9
#: Minimum hashes taken of each document.
MIN_HASHES = 160
#: Shingles that one task searches in memory (8 bytes each, with a few copies);
#: larger neighbourhoods are searched by joins.
LOCAL_SHINGLES = 2_000_000


def band_rows(percent: int) -> int:
    """Most rows a band can have while linking pairs still meet in some band."""
    similarity = percent / 100
    fitting = [r for r in range(1, 9) if (1 - similarity ** r) ** (MIN_HASHES // r) <= MISS]
    return max(fitting, default=1)


def band_keys(shingles: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of minimum hashes over a non-empty set."""
    factors = (mix(np.arange(1, MIN_HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    halves = (shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32))
    least = np.full(MIN_HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 1024):
        for half, ids in enumerate((slice(0, None, 2), slice(1, None, 2))):
            some = halves[half][at:at + 1024]
            np.minimum(least[ids], (some[None, :] * factors[ids, None]).min(axis=1), out=least[ids])
    bands = MIN_HASHES // rows
    parts = least[:bands * rows].astype(np.uint64).reshape(bands, rows)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for i in range(rows):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, i])
    return key.view(np.int64)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    total = np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def _sketcher(size: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, size) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("key"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([band_keys(s, rows) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "key", "n_shingles", "node", "bands"])
    return sketch


def needed_overlap(a: int, b: int | np.ndarray, percent: int):
    """Least number of shared shingles with which sets of these sizes link."""
    return -((a + b) * -percent // (100 + percent))


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group number of each set, by an exact T-occurrence search among them."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    local = np.searchsorted(tokens, np.concatenate(sets))
    lists = owner[np.argsort(local, kind="stable")]  # each token's documents, smallest first
    begins = np.concatenate(([0], np.cumsum(counts)))
    ends = np.concatenate(([0], np.cumsum(sizes)))
    group = np.arange(len(sets))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for q in range(1, len(sets)):
        size = int(sizes[q])
        least = -(size * -percent // 100)  # a smaller partner shares at least this many
        first = int(np.searchsorted(sizes[:q], least))
        if first == q:
            continue
        own = local[ends[q]:ends[q + 1]]
        own = own[np.argsort(counts[own], kind="stable")]
        n_long = max(0, least - max(1, least // 16))
        short, long = own[:size - n_long], own[size - n_long:]
        runs = []
        for token in short[counts[short] > 1]:
            run = lists[begins[token]:begins[token + 1]]
            runs.append(run[np.searchsorted(run, first):np.searchsorted(run, q)])
        if not runs:
            continue
        # A stable sort merges the sorted runs; equal neighbours are occurrences.
        merged, seen = np.unique(np.sort(np.concatenate(runs), kind="stable"), return_counts=True)
        needed = needed_overlap(size, sizes[merged], percent)
        fits = seen + n_long >= needed
        long = np.sort(long)
        for c, count, enough in sorted(zip(merged[fits], seen[fits], needed[fits]), key=lambda x: -x[1]):
            if top(c) == top(q):
                continue
            theirs = local[ends[c]:ends[c + 1]]
            at = np.minimum(np.searchsorted(theirs, long), len(theirs) - 1)
            if count + int((theirs[at] == long).sum()) >= enough:
                a, b = sorted((top(c), top(q)))
                group[b] = a
    found = np.empty(len(sets), np.int64)
    found[order] = [order[top(i)] for i in range(len(sets))]
    return found


def _linker(size: int, percent: int):
    def link(batch: pd.DataFrame) -> pd.DataFrame:
        sets = {}
        for node, text in zip(batch["node"], batch["text"]):
            found = shingle_set(text, size)
            if set_id(found) == node:  # else another row that uses the same doc_id
                sets[node] = found
        nodes = np.array([*sets], np.int64)
        groups = linked_groups([*sets.values()], percent)
        return pd.DataFrame({"node": nodes, "component": nodes[groups]})
    return link


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets reach the similarity."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(a, "a").join(b, "b")
            .where(100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)).select("a", "b"))


def links_by_joins(sets: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` for neighbourhoods of any size, from ``sets(root, node, shingles)``.

    Shingles are ordered by how many documents hold them.  Linking documents
    share one of their rarest n - T + 1, so only those lists are joined.  Each
    list is first reduced to links with one hub; afterwards only pairs from
    different groups, whose positions still allow T common shingles, are left.
    """
    n = F.size("shingles")
    every = sets.select("root", "node", n.alias("n"), F.explode("shingles").alias("token"))
    common = every.groupBy("root", "token").agg(F.count("*").alias("held"))
    rank = Window.partitionBy("node").orderBy("held", "token")
    short = stored(
        every.join(common, ["root", "token"]).withColumn("at", F.row_number().over(rank))
        .where(F.col("at") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).where("held > 1"), "short-lists")
    hubs = short.groupBy("root", "token").agg(F.min(F.struct("at", "node")).alias("hub"))
    stars = (short.join(hubs, ["root", "token"]).where("node <> hub.node")
             .select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct())
    near = stored(_verified(stars, sets, percent), "hub-links")
    grouped = short.join(components(near).withColumnRenamed("root", "part"), "node", "left").withColumn(
        "part", F.coalesce("part", "node"))
    mixed = grouped.groupBy("root", "token").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p <> q")
    left = grouped.join(mixed.select("root", "token"), ["root", "token"])
    x, y = left.alias("x"), left.alias("y")
    room = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")) + 1
    rest = (x.join(y, (F.col("x.root") == F.col("y.root")) & (F.col("x.token") == F.col("y.token"))
                   & (F.col("x.node") < F.col("y.node")) & (F.col("x.part") != F.col("y.part"))
                   & (room * (100 + percent) >= percent * (F.col("x.n") + F.col("y.n"))))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    links = near.union(_verified(rest, sets, percent))
    return components(links).select("node", F.col("root").alias("component"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80,
                          local_shingles: int = LOCAL_SHINGLES) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row for each row of ``docs``.

    Needs columns ``doc_id`` and ``text``; others are ignored.  A-Z is
    lower-cased.  A text with fewer words than a shingle is one shingle; a
    text without words has none and links with nothing.  ``component_id`` is
    the least ``doc_id`` of the group; a row without ``doc_id`` takes its
    group's, or null.  Repeated rows are copies like any others.
    """
    # ``key`` finds a row's text again; rows without an id go by a hash of their text.
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs = docs.withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))
    rows = band_rows(percent)
    sketches = stored(in_small_batches(docs).mapInArrow(
        _sketcher(shingle, rows), "doc_id long, key long, n_shingles long, node long, bands array<long>"), "sketches")
    classes = stored(sketches.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min("key").alias("key"), F.any_value("bands").alias("bands"),
        F.max("n_shingles").alias("n")), "shingle-sets")
    keys = classes.select("node", F.explode("bands").alias("band"))
    hubs = keys.groupBy("band").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    edges = keys.join(hubs, "band").where("a <> node").select("a", F.col("node").alias("b"))
    near = components(edges)
    members = near.join(classes, "node").select("root", "node", "key", "n")
    large = members.groupBy("root").agg(F.sum("n").alias("total")).where(F.col("total") > local_shingles)
    members = stored(members.join(large, "root", "left").select(
        "root", "node", "key", F.col("total").isNotNull().alias("is_large")), "neighbours")
    texts = members.join(likely_in(docs, members, "key"), "key")
    groups = texts.where("not is_large").select("root", "node", "text").groupBy("root").applyInPandas(
        _linker(shingle, percent), "node long, component long")
    if members.where("is_large").limit(1).count():
        sets = stored(texts.where("is_large").select("root", "node", "text").mapInPandas(
            _set_maker(shingle), "root long, node long, shingles array<long>").dropDuplicates(["node"]), "large-sets")
        groups = groups.union(links_by_joins(sets, percent))
    linked = (classes.select("node", "first_id").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(least, "component").select("node", "component_id")
    return sketches.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _set_maker(size: int):
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, size) for text in batch["text"]]
            right = np.array([set_id(s) == node for s, node in zip(sets, batch["node"])], bool)
            yield pd.DataFrame({"root": batch["root"], "node": batch["node"],
                                "shingles": [s.view(np.int64) for s in sets]})[right]
    return make


def without_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each group left: the one with the least ``doc_id``.

    Rows without ``doc_id`` stay; of rows equal in ``doc_id`` and text one stays.
    """
    groups = stored(near_duplicate_groups(docs, shingle, percent), "near-duplicates")
    dropped = groups.where("component_id <> doc_id").select("doc_id")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    single, others = split_likely(docs, dropped.union(repeated))
    others = others.join(dropped.distinct(), "doc_id", "left_anti").select(*docs.columns)
    rows = others.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return single.union(rows.dropDuplicates(["doc_id", "text_hash"]).select("row.*"))
