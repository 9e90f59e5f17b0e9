"""Scores documents by how much more they read like a target domain than like the corpus.

Two bigram models are counted, one on the target texts and one on all texts.
Both know every word and word pair of either and are smoothed alike, so they
differ only in what they were counted on.  A document's score is the difference
of its per-word cross-entropies: negative where the target model expects it better.

The counts grow with the texts, so no process holds them all.  Documents are
dealt to blocks, and each block asks once for each of its n-grams.  The n-grams
of all blocks are summed by ranges of their hashes and written as a table that
has the sums in the order in which the block asked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .words import window_hashes, word_hashes

#: Bytes of text in a block, about.
BLOCK_BYTES = 4 << 20
#: Words' worth of belief in the single-word model where a pair is judged.
PAIR_SMOOTHING = 20.0
#: Words' worth of belief in unknown words.
WORD_SMOOTHING = 1000.0

_ASKED = "range int, block int, keys binary, target binary, every binary"
_ANSWERED = "range int, block int, target binary, every binary, vocabulary long, target_words long, every_words long"


def _ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and the keys of all words (even) and of all word pairs (odd).

    A text's first word has no pair.
    """
    words = [word_hashes(text, fold_case=True) for text in texts]
    pairs = [window_hashes(w, 2) for w in words if len(w) > 1]
    join = lambda parts: np.concatenate([np.zeros(0, np.uint64), *parts])
    return (np.array([len(w) for w in words], np.int64), join(words) & ~np.uint64(1), join(pairs) | np.uint64(1))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers with their first bytes first, then all second ones, and so on, which compresses well."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _asked(texts: list[str | None], block: int | None, ranges: int, in_target: np.ndarray) -> pa.Table:
    """The distinct n-grams of some texts with their counts, one row for each range of hashes.

    Texts without a block belong to the target alone.
    """
    sizes, words, pairs = _ngrams(texts)
    keys, at = np.unique(np.concatenate((words, pairs)), return_inverse=True)
    wanted = np.concatenate((np.repeat(in_target, sizes), np.repeat(in_target, np.maximum(sizes - 1, 0))))
    target = np.bincount(at[wanted], minlength=len(keys))
    every = np.zeros(len(keys), np.int64) if block is None else np.bincount(at, minlength=len(keys))
    limits = np.searchsorted(keys, np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64))
    rows = [(number, block, _packed(np.diff(key, prepend=np.uint64(0))), _packed(some), _packed(of_all))
            for number, (key, some, of_all) in enumerate(zip(*(np.split(v, limits) for v in (keys, target, every)))) if len(key)]
    columns = list(zip(*rows)) or [()] * 5
    types = [pa.int32()] * 2 + [pa.binary()] * 3
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["range", "block", "keys", "target", "every"])


def _sum_range(table: pa.Table) -> pa.Table:
    """What each block asked for, summed over all texts; a row without a block has the range's totals."""
    asked = table.to_pydict()
    parts = [np.cumsum(_unpacked(steps).view(np.uint64)) for steps in asked["keys"]]
    keys, at = np.unique(np.concatenate(parts), return_inverse=True)
    sums = [np.bincount(at, np.concatenate([_unpacked(data) for data in asked[name]]), len(keys)).astype(np.int64)
            for name in ("target", "every")]
    words = keys & np.uint64(1) == 0
    number = asked["range"][0]
    rows = [(number, None, None, None, int(words.sum()), *(int(s[words].sum()) for s in sums))]
    for block, places in zip(asked["block"], np.split(at, np.cumsum([len(part) for part in parts])[:-1])):
        if block is not None:
            rows.append((number, block, *(_packed(s[places]) for s in sums), None, None, None))
    types = [pa.int32()] * 2 + [pa.binary()] * 2 + [pa.int64()] * 3
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    ["range", "block", "target", "every", "vocabulary", "target_words", "every_words"])


def _block(value: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(blocks)).cast("int")


def in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``block, doc_id, text``, and the number of blocks; a row's block depends on its values alone."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_BYTES))
    # Documents without an id are spread by their texts.
    block = F.when(F.col("doc_id").isNull(), _block(F.col("text"), blocks)).otherwise(_block(F.col("doc_id").cast("long"), blocks))
    return docs.select(block.alias("block"), "doc_id", "text"), blocks


def count_models(blocks: DataFrame, number: int, target: DataFrame) -> DataFrame:
    """The counts of all n-grams in the target and in all texts, as a written table.

    For each block and range of hashes it has the counts of the block's n-grams
    in the order of their keys.  Rows without a block have the numbers of
    distinct words, of target words and of all words in the range.
    """
    def count_target(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _asked(batch.column("text").to_pylist(), None, number, np.ones(len(batch), bool)).to_batches()

    def count_block(rows: pa.Table, ids: pa.Table) -> pa.Table:
        if not len(rows):
            return _asked([], None, number, np.zeros(0, bool))
        in_target = pc.is_in(rows["doc_id"], ids["doc_id"].combine_chunks(), skip_nulls=True).to_numpy()
        return _asked(rows["text"].to_pylist(), rows["block"][0].as_py(), number, in_target)

    by_id = "text" not in target.columns
    ids = target.select(F.col("doc_id").cast("long").alias("doc_id")) if by_id else blocks.sparkSession.createDataFrame([], "doc_id long")
    ids = ids.where("doc_id is not null").select(_block(F.col("doc_id"), number).alias("block"), "doc_id")
    asked = blocks.withColumn("doc_id", F.col("doc_id").cast("long")).groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(
        count_block, _ASKED)
    if not by_id:
        asked = asked.union(target.select("text").mapInArrow(count_target, _ASKED))
    return stored(asked.groupBy("range").applyInArrow(_sum_range, _ANSWERED), "ngram-counts")


def entropies(texts: list[str | None], counts: np.ndarray, totals: np.ndarray, vocabulary: int,
              ) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and its bits per word under both models (rows; not a number without words).

    ``counts`` has the counts of the texts' distinct n-grams in the order of their keys.
    """
    sizes, words, pairs = _ngrams(texts)
    keys, at = np.unique(np.concatenate((words, pairs)), return_inverse=True)
    if counts.shape[1] != len(keys):
        raise ValueError("the documents changed while they were scored")
    single, both = np.split(counts[:, at].astype(np.float64), [len(words)], axis=1)
    chance = (single + WORD_SMOOTHING / max(1, vocabulary)) / (totals[:, None] + WORD_SMOOTHING)
    ends = np.cumsum(sizes)
    follows = np.ones(len(words), bool)
    follows[(ends - sizes)[sizes > 0]] = False
    later = np.flatnonzero(follows)
    before = single[:, later - 1]
    chance[:, later] = (np.minimum(both, before) + PAIR_SMOOTHING * chance[:, later]) / (before + PAIR_SMOOTHING)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    bits = np.stack([np.bincount(text_of, row, len(sizes)) for row in -np.log2(chance)])
    return sizes, np.divide(bits, sizes, out=np.full(bits.shape, np.nan), where=sizes > 0)


def cross_entropy_difference(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_entropy, corpus_entropy, difference`` for each row of ``docs(doc_id, text)``.

    ``target`` needs ``text``, or only ``doc_id`` when its texts are among
    ``docs``, which are then not moved for it.  A text without words has null entropies.
    """
    blocks, number = in_blocks(docs)
    models = count_models(blocks, number, target)
    vocabulary, *totals = models.where("block is null").agg(
        *[F.coalesce(F.sum(c), F.lit(0)) for c in ("vocabulary", "target_words", "every_words")]).first()
    totals = np.array(totals, np.float64)

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("range")
        counts = np.stack([np.concatenate([np.zeros(0, np.int64), *map(_unpacked, answers[name].to_pylist())])
                           for name in ("target", "every")])
        sizes, (wanted, usual) = entropies(rows["text"].to_pylist(), counts, totals, vocabulary)
        return pa.table([rows["doc_id"], pa.array(sizes), pa.array(wanted, from_pandas=True), pa.array(usual, from_pandas=True)],
                        ["doc_id", "n_words", "target_entropy", "corpus_entropy"])

    answers = models.where("block is not null").select("block", "range", "target", "every")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_words long, target_entropy double, corpus_entropy double").withColumn(
        "difference", F.col("target_entropy") - F.col("corpus_entropy"))
