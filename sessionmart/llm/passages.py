"""Finds long passages that documents share, also when some words differ.

Each document is sampled at seeds: the least hash among every ``WINDOW``
consecutive word k-mers, so equal stretches of text are sampled at the same
places.  A seed found in several documents is matched with its first document
only, never with all of them, so a passage in n documents gives n - 1 matches.
Two seeds in a row are matched with the first document that has both in a row,
and then all seeds that these two documents share: parts of a passage may stand
in different earlier documents.
The matches of two documents that lie in the same order in both are chained:
a Fenwick tree finds the best chain before each match, and gaps cost points.
Chains are then aligned word by word, with the words kept around each seed,
and extended to both sides as long as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import in_small_batches, likely_in, stored
from .words import window_hashes, word_hashes

#: Words in a seed, and seeds from which one is chosen.
SEED_WORDS = 6
WINDOW = 16
#: Words kept before and from each seed, one byte each.
BEFORE, AFTER = 24, 32
#: Rows of the bit table (8 bytes each) that spares most unshared seeds the join.
SEED_FILTER_ROWS = 1 << 20
#: Points that a gap costs for each word on either side; a seed brings SEED_WORDS points.
GAP_COST = 0.1
#: Points by which an extension may fall below its best before it ends.
DROP = 6


def seeds(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and word positions of a document's seeds, in the order of their places."""
    if len(hashes) < SEED_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    windows = window_hashes(hashes, SEED_WORDS)
    width = min(WINDOW, len(windows))
    least = np.lib.stride_tricks.sliding_window_view(windows, width).argmin(axis=1)
    at = np.unique(least + np.arange(len(least)))
    return windows[at].view(np.int64), at


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, values, pairs, places, words = [], [], [], [], []
        for number, text in enumerate(batch.column("text").to_pylist()):
            hashes = word_hashes(text, fold_case=True)
            found, at = seeds(hashes)
            short = hashes.astype(np.uint8).tobytes()
            ids.append(np.full(len(at), number))
            values.append(found)
            # The last seed has none after it; its pair is the seed alone.
            pairs.append(np.append(window_hashes(found.view(np.uint64), 2).view(np.int64), found[-1:])[:len(found)]
                         if len(found) > 1 else found)
            places.append(at)
            words += [short[max(0, a - BEFORE):a + AFTER] for a in at.tolist()]
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(join(ids).astype(np.int64))), pa.array(join(values).astype(np.int64)),
             pa.array(join(pairs).astype(np.int64)),
             pa.array(join(places).astype(np.int32)), pa.array(words, pa.binary())], ["doc_id", "seed", "pair", "at", "words"])


def best_chains(a: list[int], b: list[int]) -> list[list[int]]:
    """Chains of matches ``(a[i], b[i])`` that rise in both texts, best first; each match is in one chain.

    ``a`` is sorted.  A chain's points are ``SEED_WORDS`` for each match, less
    what overlaps, minus ``GAP_COST`` for each word between matches.
    """
    ranks = {v: i + 1 for i, v in enumerate(sorted(set(b)))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ranks) + 1)
    points, before = [0.0] * len(a), [-1] * len(a)
    waiting: list[int] = []
    for i in range(len(a)):
        if i and a[i] != a[i - 1]:  # matches at one place do not follow each other
            for j in waiting:
                value, k = (points[j] + GAP_COST * (a[j] + b[j]), j), ranks[b[j]]
                while k < len(tree):
                    if value > tree[k]:
                        tree[k] = value
                    k += k & -k
            waiting = []
        best, k = (0.0, -1), ranks[b[i]] - 1
        while k:
            if tree[k][1] >= 0 and (best[1] < 0 or tree[k] > best):
                best = tree[k]
            k -= k & -k
        joined = best[0] - GAP_COST * (a[i] + b[i]) if best[1] >= 0 else 0.0
        points[i], before[i] = SEED_WORDS + max(0.0, joined), best[1] if joined > 0 else -1
        waiting.append(i)
    chains, used = [], [False] * len(a)
    for i in sorted(range(len(a)), key=points.__getitem__, reverse=True):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _edits(x: bytes, y: bytes) -> int:
    """Words to replace, add or remove to turn one stretch into the other."""
    row = list(range(len(y) + 1))
    for i, c in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
    return row[-1]


def _extension(x: bytes, y: bytes) -> tuple[int, int]:
    """How far two stretches agree from their start, and the replaced words in it."""
    points = best = length = wrong = errors = 0
    for i, (c, d) in enumerate(zip(x, y), 1):
        points += 1 if c == d else -2
        wrong += c != d
        if points > best:
            best, length, errors = points, i, wrong
        elif points < best - DROP:
            break
    return length, errors


def align(a: list[int], b: list[int], x: list[bytes], y: list[bytes]) -> tuple[int, int, int, int, int]:
    """Start and end of a chain's passage in both texts, and the words that differ.

    ``x`` and ``y`` hold the words around each match.  A gap longer than they
    reach counts as differing where nothing is known of it.
    """
    errors = 0
    for i in range(1, len(a)):
        step, other = a[i] - a[i - 1], b[i] - b[i - 1]
        if step == other and step <= SEED_WORDS:
            continue
        known = AFTER
        gap_x, gap_y = (w[min(p, BEFORE):][:min(s, known)] for w, p, s in ((x[i - 1], a[i - 1], step), (y[i - 1], b[i - 1], other)))
        if step == other:
            errors += sum(c != d for c, d in zip(gap_x, gap_y))
            rest = step - len(gap_x)
            if rest > 0:
                left_x, left_y = (w[:min(p, BEFORE)][-rest:] for w, p in ((x[i], a[i]), (y[i], b[i])))
                errors += sum(c != d for c, d in zip(left_x, left_y)) + max(0, rest - BEFORE)
        else:
            errors += _edits(gap_x, gap_y) + max(0, max(step, other) - known)
    head, wrong = _extension(x[0][:min(a[0], BEFORE)][::-1], y[0][:min(b[0], BEFORE)][::-1])
    tail, more = _extension(x[-1][min(a[-1], BEFORE):], y[-1][min(b[-1], BEFORE):])
    return a[0] - head, a[-1] + tail, b[0] - head, b[-1] + tail, errors + wrong + more


def _aligner(min_words: int, identity: float):
    names = ["start", "end", "other_start", "other_end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            for number, matches in enumerate(batch.column("matches").to_pylist()):
                a, b, x, y = ([m[k] for m in matches] for k in ("at", "other_at", "words", "other_words"))
                for chain in best_chains(a, b):
                    *span, errors = align(*([v[i] for i in chain] for v in (a, b, x, y)))
                    length = min(span[1] - span[0], span[3] - span[2])
                    if length >= min_words and errors <= (1 - identity) * length:
                        rows.append(number)
                        out.append((*span, 1 - errors / length))
            columns = list(zip(*out)) or [()] * 5
            take = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(take), batch.column("other_id").take(take),
                 *[pa.array(c, pa.int32()) for c in columns[:4]], pa.array(columns[4], pa.float64())],
                ["doc_id", "other_id", *names, "identity"])
    return run


def _beside_first(shared: DataFrame) -> DataFrame:
    """``doc_id, other_id, at, words, first``: seeds that a document shares with the first holder of two of
    its seeds in a row, where the seed itself has an earlier holder.

    Each link carries a short form of the linked document's seeds, so that nearly
    all seeds which the two do not share are dropped where they are read.
    """
    brief = F.pmod("seed", F.lit(1 << 16)).cast("int")
    pairs = shared.groupBy("pair").agg(F.min("doc_id").alias("linked"), F.max("doc_id").alias("last_id")).where(
        "linked < last_id").drop("last_id")
    links = stored(shared.select("doc_id", "pair").join(pairs, "pair").where("doc_id <> linked").select(
        "doc_id", "linked").distinct(), "linked-documents")
    seeds_of = likely_in(shared, links.select(F.col("linked").alias("doc_id"))).withColumnRenamed("doc_id", "linked")
    links = links.join(seeds_of.groupBy("linked").agg(F.collect_set(brief).alias("briefs")), "linked")
    both = shared.join(links, "doc_id").where((F.col("other_id") != F.col("linked")) & F.array_contains("briefs", brief))
    places = seeds_of.groupBy("linked", "seed").agg(F.min(F.struct("at", "words")).alias("first"))
    return both.select("doc_id", "linked", "seed", "at", "words").join(places, ["linked", "seed"]).select(
        "doc_id", F.col("linked").alias("other_id"), "at", "words", "first")


def shared_passages(docs: DataFrame, min_words: int = 50, identity: float = 0.8) -> DataFrame:
    """``doc_id, other_id, start, end, other_start, other_end, identity``: passages that two documents share.

    Positions count words from 0, the end not included.  ``other_id`` is the
    least ``doc_id`` among those with a same seed, or with the same two seeds in a row.  Needs
    ``doc_id, text``; rows without either, and texts of under ``SEED_WORDS``
    words, share nothing.  Rows repeated under one ``doc_id`` count as one document.
    """
    columns = "doc_id long, seed long, pair long, at int, words binary"
    sampled = in_small_batches(docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")).mapInArrow(_sample, columns)
    firsts = sampled.groupBy("seed").agg(F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last_id")).where(
        "other_id < last_id").drop("last_id")
    firsts = stored(firsts, "first-documents")
    shared = stored(likely_in(sampled, firsts, "seed", SEED_FILTER_ROWS).join(firsts, "seed"), "shared-seeds")
    first = shared.where("doc_id = other_id").groupBy("seed").agg(F.min(F.struct("at", "words")).alias("first"))
    matches = shared.where("doc_id <> other_id").join(first, "seed").select("doc_id", "other_id", "at", "words", "first")
    matches = matches.union(_beside_first(shared)).groupBy("doc_id", "other_id").agg(
        F.sort_array(F.collect_set(F.struct("at", F.col("first.at").alias("other_at"), "words",
                                            F.col("first.words").alias("other_words")))).alias("matches"))
    return matches.mapInArrow(
        _aligner(min_words, identity),
        "doc_id long, other_id long, start int, end int, other_start int, other_end int, identity double")
