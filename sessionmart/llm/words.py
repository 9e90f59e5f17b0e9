"""Words of a text and their 64-bit hashes, computed in bulk with numpy.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Hashes depend only on the word's
UTF-8 bytes, so they agree between workers and between runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes hashed at once; a text is cut into pieces of about this size between words.
PIECE_BYTES = 1 << 18

_STEP = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def encoded(text: str | None, fold_case: bool = False) -> bytes:
    """UTF-8 bytes of a text (null: none); folding lowers A-Z only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return data.lower() if fold_case else data


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v = v ^ (v >> np.uint64(27))
    v = v * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Whether a byte belongs to a word, and its random 64-bit value."""
    in_word = np.ones(256, bool)
    in_word[[32, 9, 10, 11, 12, 13]] = False
    return in_word, mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)


_IN_WORD, _BYTE_VALUES = _byte_tables()
# Filled as texts come; a plain dictionary, unlike a cached function, can be sent to workers by value.
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and of its inverse."""
    if size not in _POWERS:
        rows = []
        for base in (_STEP, pow(_STEP, -1, 1 << 64)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            rows.append(np.cumprod(row, dtype=np.uint64))
        _POWERS.clear()
        _POWERS[size] = rows[0], rows[1]
    return _POWERS[size]


def _pieces(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and bytes of pieces that end between words."""
    at = 0
    while len(data) - at > PIECE_BYTES:
        end = at + PIECE_BYTES
        cut = max(data.rfind(c, at, end) for c in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
        if cut < 0:  # one word fills the whole piece: extend to its end
            found = [p for c in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f") if (p := data.find(c, end)) >= 0]
            cut = min(found, default=len(data) - 1)
        yield at, data[at:cut + 1]
        at = cut + 1
    yield at, data[at:]


def spans_and_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts, byte ends and hashes of all words of an encoded text."""
    starts, ends, hashes = [], [], []
    for at, piece in _pieces(data):
        if not piece:
            continue
        codes = np.frombuffer(piece, np.uint8)
        inside = _IN_WORD[codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        edges = np.concatenate((np.zeros(int(inside[0]), np.int64), edges,
                                np.full(int(inside[-1]), len(codes), np.int64)))
        first, last = edges[0::2], edges[1::2]
        size = max(PIECE_BYTES, len(codes))
        power, inverse = _powers(size)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[codes] * power[:len(codes)], out=sums[1:])
        starts.append(first + at)
        ends.append(last + at)
        hashes.append(mix((sums[last] - sums[first]) * inverse[first]))
    if not starts:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


def word_hashes(text: str | None, fold_case: bool = False) -> np.ndarray:
    """One 64-bit hash for each word, in order."""
    return spans_and_hashes(encoded(text, fold_case))[2]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each window of ``size`` consecutive words.

    A shorter text has one window, the whole sequence; no words, no window.
    """
    width = min(size, len(hashes))
    if not width:
        return hashes
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        factor = np.uint64((_STEP * (2 * i + 3)) & _MASK | 1)
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[i:len(hashes) - width + 1 + i] * factor
    return mix(total)


def shingle_set(text: str | None, size: int, fold_case: bool = True) -> np.ndarray:
    """Sorted distinct window hashes of a text."""
    return np.unique(window_hashes(word_hashes(text, fold_case), size))
