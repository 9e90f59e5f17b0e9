"""Judges whether a text reads like prose of a known language.

A document is described by two histograms: the classes of its characters, and
how often it uses each of the common words.  Both are compared with language
references by the Jensen-Shannon distance; a text is kept when it is close to
at least one reference.  The references are counted over the whole corpus, so
nothing has to be known about a language in advance.  Simple counts (words,
symbols, repeated lines and phrases) rule out short and repetitive texts first.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import in_small_batches, stored
from .words import encoded

#: Different words a task holds before it passes its counts on.
WORDS_IN_MEMORY = 400_000
#: A language is a reference when it has at least this share of all words, in so
#: many documents.  A text with a language of its own is thus never its own reference.
REFERENCE_SHARE = 0.001
REFERENCE_DOCUMENTS = 20
#: A word is common when it makes up at least this share of its language.
COMMON_SHARE = 0.002
#: Texts with fewer words say too little for their word histogram to be judged.
MIN_WORDS_FOR_HISTOGRAM = 50
#: Largest distances (0: same, 1: nothing in common) at which a text is kept.
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.46

CLASSES = ("lower", "upper", "digit", "beyond ASCII", "sentence mark", "other mark", "space", "control")


def _byte_classes() -> np.ndarray:
    """The class of each byte of UTF-8; bytes that continue a character have none."""
    table = np.full(256, len(CLASSES), np.uint8)
    for first, last, number in ((0, 31, 7), (33, 126, 5), (48, 57, 2), (65, 90, 1), (97, 122, 0), (127, 127, 7), (192, 255, 3)):
        table[first:last + 1] = number
    table[[ord(c) for c in ".,;:?!'\"()-"]] = 4
    table[[ord(c) for c in " \t\n\v\f\r"]] = 6
    return table


_CLASS_OF = _byte_classes()
_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def character_classes(data: bytes) -> np.ndarray:
    """Number of characters of each class."""
    return np.bincount(_CLASS_OF[np.frombuffer(data, np.uint8)], minlength=len(CLASSES) + 1)[:len(CLASSES)]


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2) of two histograms; 1 when one of them is empty."""
    if not p.sum() or not q.sum():
        return 1.0
    p, q = p / p.sum(), q / q.sum()
    middle = (p + q) / 2
    parts = [(x[x > 0] * np.log2(x[x > 0] / middle[x > 0])).sum() for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(parts) / 2)))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    twice = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(windows)] |= twice
    return int(covered.sum())


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of a task by language; character classes are counted as ``#0`` to ``#7``, all words as ``#``
    and documents as ``##``."""
    held: dict[str | None, tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, (words, others) in held.items():
            found = chain(((False, w.decode("utf-8", "replace"), n) for w, n in words.items()),
                          ((True, name, n) for name, n in others.items()))
            special, names, counts = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(names), pa.string()), pa.array(special), pa.array(names), pa.array(counts, pa.int64())],
                ["lang", "special", "name", "n"])
        held.clear()

    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang")):
            data = encoded(text.as_py())
            found = data.lower().split()
            words, others = held.setdefault(lang.as_py(), (Counter(), Counter()))
            words.update(found)
            classes = {f"#{i}": int(n) for i, n in enumerate(character_classes(data))}
            others.update(classes | {"#": len(found), "##": 1})
        if sum(len(words) for words, _ in held.values()) > WORDS_IN_MEMORY:
            yield from rows()
    yield from rows()


def language_references(docs: DataFrame) -> list[tuple[dict[bytes, float], np.ndarray]]:
    """For each language with enough text: the shares of its common words, and its character classes.

    Needs ``text, lang``; rows without a language form one more reference.
    What comes to the driver is bounded: at most 1 / REFERENCE_SHARE languages
    with 1 / COMMON_SHARE words each.
    """
    counts = in_small_batches(docs.select("text", F.col("lang").cast("string").alias("lang"))).mapInArrow(
        _count_languages, "lang string, special boolean, name string, n long")
    totals = stored(counts.groupBy("lang", "special", "name").agg(F.sum("n").alias("n")), "language-counts")
    of = lambda name: F.sum(F.when(F.col("name") == name, F.col("n")))
    sizes = totals.where("special").groupBy(F.col("lang").alias("of")).agg(of("#").alias("words"), of("##").alias("docs"))
    whole = sizes.agg(F.sum("words")).first()[0] or 0
    sizes = sizes.where((F.col("words") >= REFERENCE_SHARE * whole) & (F.col("docs") >= REFERENCE_DOCUMENTS))
    kept = totals.join(sizes, F.col("lang").eqNullSafe(F.col("of"))).where(
        F.col("special") | (F.col("n") >= COMMON_SHARE * F.col("words")))
    common: dict[str | None, dict[bytes, float]] = {}
    classes: dict[str | None, np.ndarray] = {}
    for row in kept.select("lang", "special", "name", "n", "words").collect():
        if not row.special:
            common.setdefault(row.lang, {})[row.name.encode()] = row.n / row.words
        elif row.name.strip("#"):
            classes.setdefault(row.lang, np.zeros(len(CLASSES)))[int(row.name[1:])] = row.n
    return [(common.get(lang, {}), classes[lang]) for lang in sorted(classes, key=str) if classes[lang].sum()]


def _judge(references: list[tuple[dict[bytes, float], np.ndarray]]):
    vocabulary = {word: i for i, word in enumerate(sorted({w for shares, _ in references for w in shares}))}
    expected = []
    for shares, classes in references:
        row = np.zeros(len(vocabulary) + 1)  # the last place counts all other words
        for word, share in shares.items():
            row[vocabulary[word]] = share
        row[-1] = max(0.0, 1 - row.sum())
        expected.append((row, classes))

    def one(text: str | None) -> tuple:
        data = encoded(text)
        words = data.split()
        codes = np.frombuffer(data, np.uint8)
        classes = character_classes(data)
        repeats = repeated_words(words)
        failed = len(words) < 50 or 100 * repeats > 50 * len(words)
        by_class = min((distance(classes, c) for _, c in expected), default=1.0)
        by_word = None
        if len(words) >= MIN_WORDS_FOR_HISTOGRAM:
            counts = np.zeros(len(vocabulary) + 1)
            for word, n in Counter(data.lower().split()).items():
                counts[vocabulary.get(word, -1)] += n
            by_word = min((distance(counts, r) for r, _ in expected), default=1.0)
        kept = not failed and by_class <= MAX_CHARACTER_DISTANCE and (by_word is None or by_word <= MAX_WORD_DISTANCE)
        return (len(words), int(classes.sum() - classes[6]), int(_SYMBOLS[codes].sum()), repeated_lines(data), repeats,
                failed, kept, by_class, by_word)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
        for batch in batches:
            rows = [one(text) for text in batch.column("text").to_pylist()]
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                 "character_distance", "word_distance"])
    return judge


def prose_verdicts(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs(doc_id, text, lang)`` with its counts, distances and verdict.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    phrases.  ``kept``: not so, and close to a reference in both histograms;
    texts under ``MIN_WORDS_FOR_HISTOGRAM`` are judged by characters alone and
    have a null ``word_distance``.  A null text has no words and fails.
    ``lang`` only groups the references, so a wrong or missing one does no harm.
    In a corpus without a reference no text is kept.
    """
    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(
        _judge(language_references(docs)),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean, character_distance double, word_distance double")
