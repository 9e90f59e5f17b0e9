"""Scores documents for toxicity, also where words were disguised.

Disguises are undone as in a noisy channel.  A passage that mixes letters with
look-alikes (``1d10t``), spaces its letters (``i d i o t``) or stretches them
(``idiooot``) becomes a lattice of the characters it may stand for, and the
Viterbi algorithm picks the reading that a character language model of the
corpus finds most likely.  The words read so are added to those written, and
both are held against terms learned from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import in_small_batches, stored
from .words import PIECE_BYTES, encoded

#: Labelled documents that the terms are learned from, at most.
TRAINING_ROWS = 10_000
#: Lengths of word beginnings that can be terms, besides whole words.
STEMS = (4, 5, 6, 7)
#: Each clean document with a term outweighs so many toxic ones.
PURITY = 3
#: Weight of toxic documents that a term must explain.
LEAST_SUPPORT = 2
#: Weight that a toxic document keeps after each term that explains it.
EXPLAINED = 0.5

#: Letters that a character can stand for in a disguised word.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "+": "t", "|": "il",
}

#: Letters with one separator between them.
_SPACED = re.compile(rb"(?<!\S)[a-z0-9@$!](?:[ .*_-][a-z0-9@$!]){3,}(?![^\s.,;:?!])")

_SYMBOLS = 64


def _character_codes() -> np.ndarray:
    """Code of each byte: 0 between words, 1-26 letters, 27 digits, 28-63 parts of other characters."""
    table = np.zeros(256, np.uint8)
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    table[ord("0"):ord("9") + 1] = 27
    table[128:] = 28 + np.arange(128) % 36
    return table


_CODES = _character_codes()
_LOOKS_ALIKE = np.isin(np.arange(256), [ord(c) for c in LOOK_ALIKES])
#: Lower-case bytes with everything but letters, digits and non-ASCII made a space.
_PLAIN = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    """All texts in lower case with two spaces between them, in pieces of little more than ``PIECE_BYTES``.

    Texts are taken one by one and long ones are cut, so that no batch is held
    in memory again as a whole.  Each piece starts with the last two bytes of
    the one before it.
    """
    piece = bytearray(b"  ")
    for batch in batches:
        for text in batch.column("text"):
            data = encoded(text.as_py(), fold_case=True)
            for at in range(0, len(data), PIECE_BYTES):
                piece += data[at:at + PIECE_BYTES]
                if len(piece) > PIECE_BYTES:
                    yield bytes(piece)
                    del piece[:-2]
            piece += b"  "
    yield bytes(piece)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_SYMBOLS ** 3, np.int64)
    for piece in _pieces(batches):
        codes = _CODES[np.frombuffer(piece, np.uint8)].astype(np.int32)
        total += np.bincount((codes[:-2] * _SYMBOLS + codes[1:-1]) * _SYMBOLS + codes[2:], minlength=len(total))
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["trigram", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each character code after any two others, from all texts.

    The table has a fixed size (64^3), whatever the corpus.
    """
    rows = in_small_batches(docs.select("text")).mapInArrow(_count_trigrams, "trigram long, n long").groupBy("trigram").agg(F.sum("n"))
    counts = np.zeros(_SYMBOLS ** 3)
    for trigram, n in rows.collect():
        counts[trigram] = n
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    single = counts.sum((0, 1)) + 1
    single /= single.sum()
    pairs = counts.sum(0)
    pairs = (pairs + 5 * single) / (pairs.sum(1, keepdims=True) + 5)
    model = (counts + 5 * pairs[None]) / (counts.sum(2, keepdims=True) + 5)
    return np.log(model).astype(np.float32)


def readings(passage: str) -> list[tuple[str, ...]]:
    """What each place of a disguised passage may stand for."""
    if re.fullmatch(r"\S(?:[ .*_-]\S)+", passage):
        passage = passage[::2]
    lattice = []
    for run in re.finditer(r"(.)\1*", passage):
        letters = LOOK_ALIKES.get(run[1], run[1])
        if len(run[0]) > 2:  # stretched: one or two were meant
            lattice += [tuple(letters), ("", *letters)]
        else:
            lattice += [tuple(letters)] * len(run[0])
    return lattice


def restore(passage: str, model: np.ndarray) -> str:
    """The most likely reading of a disguised passage under the character model.

    Each state keeps the letter that led to it and a link to the state before,
    so time and memory grow with the passage's length.
    """
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for place in [*readings(passage), (" ",)]:
        after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, path) in best.items():
            for letter in place:
                if letter:
                    c = int(_CODES[ord(letter)]) if ord(letter) < 128 else 28
                    state, value, way = (b, c), score + float(model[a, b, c]), (letter, path)
                else:
                    state, value, way = (a, b), score - 1.0, path
                if state not in after or value > after[state][0]:
                    after[state] = value, way
        best = after
    letters, path = [], max(best.values(), key=lambda found: found[0])[1]
    while path:
        letter, path = path
        letters.append(letter)
    return "".join(reversed(letters)).strip()


def disguised(data: bytes) -> set[bytes]:
    """Passages of a lower-case text in which words may be disguised.

    These are words with a look-alike beside a letter, words with a letter three
    times in a row, and runs of single letters.
    """
    codes = np.frombuffer(b"   " + data + b"    ", np.uint8)
    letter, blank = (codes >= 97) & (codes <= 122), codes <= 32
    alike = _LOOKS_ALIKE[codes]
    marks = alike[:-1] & letter[1:] | letter[:-1] & alike[1:]
    marks[:-1] |= (codes[:-2] == codes[1:-1]) & (codes[1:-1] == codes[2:]) & letter[:-2]
    hits, blanks = np.flatnonzero(marks), np.flatnonzero(blank)
    after = np.unique(np.searchsorted(blanks, hits))  # the blank that ends each marked word
    found = {data[start + 1 - 3:end - 3].strip(b".,;:?!\"'()")
             for start, end in zip(blanks[after - 1].tolist(), blanks[after].tolist())}
    between = (codes < 48) | (codes == ord("_"))
    single = ~blank[1:-1] & between[:-2] & between[2:]
    if (single[:-6] & single[2:-4] & single[4:-2] & single[6:]).any():
        found.update(m[0] for m in _SPACED.finditer(data))
    return found


def _reader(model: np.ndarray):
    """A function from a text to its distinct words, written and restored."""
    @lru_cache(maxsize=100_000)
    def restored(passage: bytes) -> str:
        return restore(passage.decode("utf-8", "replace"), model)

    def words(text: str | None) -> set[str]:
        data = encoded(text, fold_case=True)
        found = set(data.translate(_PLAIN).decode("utf-8", "replace").split())
        found.update(map(restored, disguised(data)))
        return found
    return words


def _terms_of(words: set[str], stems: tuple[int, ...] = STEMS) -> set[str]:
    """Whole words, and their beginnings marked by a star."""
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in stems))


def _term_reader(model: np.ndarray, only: frozenset[str] | None = None):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _reader(model)
        for batch in batches:
            terms = [_terms_of(words(text.as_py())) for text in batch.column("text")]
            terms = [list(t if only is None else t & only) for t in terms]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(terms, pa.list_(pa.string()))], ["toxic", "terms"])
    return read


def learn_terms(docs: DataFrame, labels: DataFrame, model: np.ndarray, rows: int = TRAINING_ROWS) -> dict[str, float]:
    """Terms of toxic documents, each with the chance that a document with it is toxic.

    ``labels`` has ``doc_id, toxic`` (0 or 1); at most ``rows`` of them are
    used, chosen by a hash, and equal texts count once.  Terms are taken
    greedily, each for the toxic documents that earlier ones explain least, so
    words that merely occur beside a toxic one are passed over.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select(
        F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic")).distinct().orderBy(
        F.xxhash64("labelled"), "toxic").limit(rows)
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).withColumn(
        "hash", F.xxhash64("text")).dropDuplicates(["hash"]).select("toxic", "text"), "labelled-texts")
    terms = "toxic int, terms array<string>"
    counts = in_small_batches(texts).mapInArrow(_term_reader(model), terms).select("toxic", F.explode("terms").alias("term")).groupBy(
        "term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("clean"))
    useful = {r.term: (r.bad, r.clean) for r in counts.where(
        (F.col("bad") >= LEAST_SUPPORT) & (F.col("bad") >= PURITY * F.col("clean"))).collect()}
    toxic = [set(r.terms) for r in in_small_batches(texts.where("toxic = 1")).mapInArrow(
        _term_reader(model, frozenset(useful)), terms).toLocalIterator()]
    return choose_terms(toxic, useful)


def choose_terms(toxic: list[set[str]], useful: dict[str, tuple[int, int]]) -> dict[str, float]:
    """The terms that explain the toxic documents best, one after another.

    ``useful`` has the numbers of toxic and of clean documents with each term.
    """
    holders: dict[str, list[int]] = {}
    for number, terms in enumerate(toxic):
        for term in terms & useful.keys():
            holders.setdefault(term, []).append(number)
    weight = np.ones(len(toxic))
    gain = lambda term: weight[holders[term]].sum() - PURITY * useful[term][1]
    waiting = [(-gain(term), term.endswith("*"), term) for term in holders]
    heapify(waiting)
    learned: dict[str, float] = {}
    while waiting:
        *_, term = heappop(waiting)
        now = gain(term)
        if now < LEAST_SUPPORT:
            continue
        if waiting and -now > waiting[0][0]:  # it has lost weight since: look again later
            heappush(waiting, (-now, term.endswith("*"), term))
            continue
        bad, clean = useful[term]
        learned[term] = (bad + 1) / (bad + clean + 2)
        weight[holders[term]] *= EXPLAINED
    return learned


def _scorer(model: np.ndarray, terms: dict[str, float], usual: float):
    """A function from texts to their scores."""
    words = _reader(model)
    stems = tuple({len(term) - 1 for term in terms if term.endswith("*")})

    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for text in texts:
            clean = 1 - usual
            for term in _terms_of(words(text.as_py()), stems) & terms.keys():
                clean *= 1 - terms[term]
            scores.append(1 - clean)
        return pa.array(scores, pa.float64())
    return score


#: Score of a text without any learned term.
USUAL = 0.02


def toxicity_scores(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, score`` for each row of ``docs(doc_id, text)``: 0 to 1, toxic from 0.5 up.

    Only texts are scored; ``labels(doc_id, toxic)`` are what to learn from.
    Null and empty texts get the score of a text without any learned term, and
    so does every text when no label is toxic.
    """
    model = character_model(docs)
    terms = learn_terms(docs, labels, model, rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(model, terms, USUAL)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), score(batch.column("text"))], ["doc_id", "score"])

    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents scored under the threshold, with all their columns (see ``toxicity_scores``)."""
    model = character_model(docs)
    terms = learn_terms(docs, labels, model)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(model, terms, USUAL)
        for batch in batches:
            yield batch.filter(pc.less(score(batch.column(place)), threshold))

    return in_small_batches(docs).mapInArrow(run, docs.schema)
