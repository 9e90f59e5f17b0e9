"""Counts the tokens of a document's sections from one encoding of the whole text.

Encoding sections on their own gives other tokens at their edges, so counts
would not add up.  Here each document is encoded once, every token's span of
bytes follows from the tokens' lengths, and the spans are joined with the
sections' intervals.  A token across an edge belongs to the section that holds
most of its bytes; at a tie, to the earlier one.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .tables import in_small_batches

Sections = list[tuple[str, int, int]]

#: How the vocabulary's texts are split before pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the pattern sees it, in runs that are long for its lookahead.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def opening_body_closing(text: str) -> Sections:
    """Character spans of a text's first line, last line and what lies between them."""
    first = text.find("\n") + 1 or len(text)
    last = max(first, text.rstrip("\n").rfind("\n") + 1)
    spans = [("opening", 0, first), ("body", first, last), ("closing", last, len(text))]
    return [s for s in spans if s[1] < s[2]]


def _encoding(ranks: bytes):
    """A function from a text to its tokens by a rank file, and the length in bytes of each token."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        lengths[rank] = len(token)
    words, spaces = (tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=table, special_tokens={})
                     for pattern in (PATTERN, r"\s+"))

    def encode(text: str) -> np.ndarray:
        # The pattern takes a run of white space as one piece, but for its last
        # character if a word follows.  On long runs it would fail, so they are cut out alike.
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [words.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                      spaces.encode_to_numpy(text[run.start():end], disallowed_special=())]
            at = end
        return np.concatenate([*parts, words.encode_to_numpy(text[at:], disallowed_special=())])
    return encode, lengths


def attribute(ends: np.ndarray, starts_at: np.ndarray, ends_at: np.ndarray) -> np.ndarray:
    """The interval that each token belongs to, or -1.

    ``ends`` are the tokens' last bytes + 1, one token after another from 0;
    the intervals are sorted and do not overlap.
    """
    if not len(starts_at):
        return np.full(len(ends), -1)
    begins = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    first = np.searchsorted(ends_at, begins, "right")
    last = np.searchsorted(starts_at, ends, "left") - 1
    owner = np.where(first <= last, first, -1)
    for i in np.flatnonzero(first < last):
        parts = np.arange(first[i], last[i] + 1)
        shared = np.minimum(ends[i], ends_at[parts]) - np.maximum(begins[i], starts_at[parts])
        owner[i] = parts[int(np.argmax(shared))]
    return owner


def section_tokens(docs: DataFrame, ranks: bytes, sections: Callable[[str], Sections] = opening_body_closing) -> DataFrame:
    """``doc_id, section, start, end, n_tokens, doc_tokens``: one row for each section of each document.

    ``ranks`` is the content of a rank file, ``sections`` names sorted,
    disjoint character spans of a text.  Tokens outside all sections have a
    row with null section and span; so has a document without tokens, with
    counts of 0.  The sections' counts add up to ``doc_tokens``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, lengths = _encoding(ranks)
        for batch in batches:
            rows = []
            for number, text in enumerate(batch.column("text").to_pylist()):
                text = text or ""
                tokens = encode(text)
                ends = np.cumsum(lengths[tokens])
                spans = sections(text)
                edges = np.array([span[1:] for span in spans], np.int64).reshape(-1, 2)
                if not text.isascii():
                    codes = np.frombuffer(text.encode(), np.uint8)
                    bytes_at = np.append(np.flatnonzero((codes & 0xC0) != 0x80), len(codes))
                    edges = bytes_at[edges]
                owner = attribute(ends, edges[:, 0], edges[:, 1])
                counts = np.bincount(owner + 1, minlength=len(spans) + 1)
                if counts[0] or not spans:
                    rows.append((number, None, None, None, int(counts[0]), len(tokens)))
                rows += [(number, *span, int(n), len(tokens)) for span, n in zip(spans, counts[1:])]
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0], pa.int64())), *map(pa.array, columns[1:], types)],
                ["doc_id", "section", "start", "end", "n_tokens", "doc_tokens"])

    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(
        run, "doc_id long, section string, start int, end int, n_tokens int, doc_tokens int")


def rank_file(path: str | None = None) -> bytes:
    """The content of a rank file; by default the byte-level one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()
