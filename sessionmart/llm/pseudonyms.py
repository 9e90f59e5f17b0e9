"""Replaces personal numbers, dates and addresses by pseudonyms of the same format.

A value is read as one number within its format (all valid dates, all card
numbers with a right check digit, ...), and a keyed Feistel network permutes the
numbers of that format.  So a card number stays a valid card number, equal
values get equal pseudonyms in every document, different values stay different,
and only the key leads back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

from .tables import in_small_batches

ROUNDS = 8

_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

#: What may be personal; each match is validated before it is replaced.
_FOUND = re.compile(
    r"(?P<email>(?<![\w.+-])[\w+-][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?P<secret>(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|(?i:password|passwd|secret|token|api_key)\s?[=:]\s?[^\s\"']{6,})"
    r"|(?<=[\"'])[0-9a-f]{32,64}(?=[\"']))"
    r"|(?P<date>(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d/-]|\.\d))"
    r"|(?P<address>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d))"
    r"|(?P<card>(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-]))"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)|(?<![\w+])\+\d(?:[ .-]?\d){7,14}(?!\d))"
    r"|(?P<social>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))", re.ASCII)
#: The same without cards: what a stretch of digits may start with that is no valid card number.
_NO_CARD = re.compile(_FOUND.pattern.replace("(?P<card>", "(?P<card>(?!)"), re.ASCII)
_GAP = re.compile(r"[ -]")
_TRIGGER = re.compile(r"[0-9@=:]")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers from 0 to ``size`` - 1."""
    if size < 2:
        return value
    side = isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, side)
        for number in range(ROUNDS):
            told = f"{kind}|{size}|{number}|{right}".encode()
            mixed = int.from_bytes(blake2b(told, key=key, digest_size=16).digest()) + left
            left, right = right, mixed % side
        value = left * side + right
        if value < size:  # else walk on along the cycle until back inside
            return value


def permute_characters(text: str, key: bytes, kind: str) -> str:
    """Permute a text among those with letters, capitals and digits at the same places."""
    sets = ["0123456789" if c.isdigit() else "abcdefghijklmnopqrstuvwxyz" if c.islower() else "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
            if c.isascii() and c.isalnum() else "" for c in text]
    value, size = 0, 1
    for c, letters in zip(text, sets):
        if c in letters:
            value, size = value * len(letters) + letters.index(c), size * len(letters)
    value = permute(value, size, key, f"{kind}|{re.sub('[a-z]', 'a', re.sub('[A-Z]', 'A', re.sub('[0-9]', '0', text)))}")
    out = []
    for c, letters in zip(reversed(text), reversed(sets)):
        if c in letters:
            value, place = divmod(value, len(letters))
            c = letters[place]
        out.append(c)
    return "".join(reversed(out))


def check_digit(digits: str) -> str:
    """The digit that makes a card number valid (Luhn)."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(text: str, digits: str) -> str:
    """Put other digits into the places of a text's digits."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in text)


def _date(text: str, key: bytes) -> str | None:
    parts = re.split(r"[-/.]", text)
    order = (0, 1, 2) if len(parts[0]) == 4 else (2, 0, 1) if "/" in text else (2, 1, 0)
    year, month, day = (int(parts[i]) for i in order)
    if "/" in text and month > 12:  # day first
        order, month, day = (2, 1, 0), day, month
    try:
        number = date(year, month, day).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= number <= _LAST_DAY:
        return None
    other = date.fromordinal(_FIRST_DAY + permute(number - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key, "date"))
    named = dict(zip(order, (f"{other.year:04}", f"{other.month:02}", f"{other.day:02}")))
    return _refill(text, "".join(named[i] for i in range(3)))


def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The pseudonym of a found value, or none when the value is not valid."""
    digits = re.sub(r"\D", "", text)
    if kind == "date":
        return _date(text, key)
    if kind == "address":
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        value = permute(int.from_bytes(bytes(parts)), 1 << 32, key, kind)
        return ".".join(map(str, value.to_bytes(4)))
    if kind == "card":
        if check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        inner = len(digits) - 2  # the first digit names the issuer's trade and stays
        value = permute(int(digits[1:-1]), 10 ** inner, key, f"card{len(digits)}")
        first = f"{digits[0]}{value:0{inner}}"
        return _refill(text, first + check_digit(first))
    if kind in ("phone", "social"):
        inner = min(len(digits), 10 if kind == "phone" else 9)
        value = permute(int(digits[-inner:]), 10 ** inner, key, f"{kind}{inner}")
        return _refill(text, digits[:-inner] + f"{value:0{inner}}")
    if kind == "email":
        name, _, host = text.rpartition("@")
        return f"{permute_characters(name, key, kind)}@{host}"
    sign = re.match(r"(?i:AKIA|[a-z_]+\s?[=:]\s?)?", text)[0]
    return sign + permute_characters(text[len(sign):], key, kind)


def _first_of_several(text: str, start: int, end: int, key: bytes) -> tuple[str | None, int]:
    """The pseudonym of what digits start with that are no card number as a whole, and where to go on."""
    gaps = [gap.start() for gap in _GAP.finditer(text, start, end)]
    for gap in reversed(gaps):
        if sum(map(str.isdigit, text[start:gap])) >= 13 and (other := pseudonym("card", text[start:gap], key)):
            return other, gap
    if (match := _NO_CARD.match(text, start)) and (other := pseudonym(match.lastgroup, match[0], key)):
        return other, match.end()
    return None, gaps[0] + 1 if gaps else end


def replace_personal(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with pseudonyms, and how many values were replaced."""
    if not text or not _TRIGGER.search(text):
        return text, 0
    parts, replaced, done, at = [], 0, 0, 0
    while match := _FOUND.search(text, at):
        start, at = match.span()
        other = pseudonym(match.lastgroup, match[0], key)
        if other is None and match.lastgroup == "card":
            other, at = _first_of_several(text, start, at, key)
        if other is not None:
            parts += text[done:start], other
            done = at
            replaced += 1
    return "".join([*parts, text[done:]]), replaced


def pseudonymized(docs: DataFrame, key: bytes, count: str | None = None) -> DataFrame:
    """The documents with pseudonyms in ``text``; all other columns stay as they are.

    Replaces e-mail names, card, phone and social security numbers, IP
    addresses, dates from 1900 to 2099, access keys and passwords.  With
    ``count``, a column of that name tells how many values were replaced.  Null
    and empty texts stay.  Formats keep their length, but for IP addresses.
    """
    if not 16 <= len(key) <= 64:
        raise ValueError("the key must have 16 to 64 bytes")
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [replace_personal(text, key) for text in batch.column(place).to_pylist()]
            columns = list(batch.columns)
            columns[place] = pa.array([text for text, _ in done], pa.string())
            names = [*batch.schema.names]
            if count:
                columns.append(pa.array([n for _, n in done], pa.int32()))
                names.append(count)
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = StructType([*docs.schema.fields, *([StructField(count, IntegerType())] if count else [])])
    return in_small_batches(docs).mapInArrow(run, schema)
