"""Validation and casting of staged text fields.

Staged extracts carry every source field as text.  A field is valid when it
can be stored in the source database's column type without loss:

* integers: an optional minus and ASCII digits (leading zeros allowed), no
  spaces, point or exponent, within the 32-bit range;
* booleans: true/false, t/f, yes/no, y/n, on/off, 1/0 in any case, with
  surrounding spaces ignored;
* timestamps: 'YYYY-MM-DD' (midnight) or 'YYYY-MM-DD HH:MM:SS' with an
  optional fraction of one to six digits, naming a real calendar instant;
* names: any text of at most 50 characters, kept exactly.

Each rule gives a ``*_problem`` expression (a reason text, NULL when the value
is valid or absent) and a ``parse_*`` expression (the typed value, NULL when
the value is invalid or absent).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import schemas as S

# \z is the end of the text; $ would also match before a closing line break.
INTEGER_TEXT = r"^-?[0-9]+\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
# Spellings accepted as booleans (compared after lower-casing and trimming).
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

NOT_INTEGER = "not_integer"
OUT_OF_RANGE = "out_of_range"
NOT_BOOLEAN = "not_boolean"
NOT_TIMESTAMP = "not_timestamp"
TOO_LONG = "too_long"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_problem(c: Column | str) -> Column:
    c = _c(c)
    significant = F.regexp_replace(c, r"^-?0*", "")
    return (
        F.when(~c.rlike(INTEGER_TEXT), F.lit(NOT_INTEGER))
        .when(F.length(significant) > 10, F.lit(OUT_OF_RANGE))
        .when(~c.try_cast("long").between(INT32_MIN, INT32_MAX), F.lit(OUT_OF_RANGE))
    )


def parse_int32(c: Column | str) -> Column:
    c = _c(c)
    return F.when(int32_problem(c).isNull(), c.try_cast("long"))


def _bool_word(c: Column) -> Column:
    return F.lower(F.trim(c))


def bool_problem(c: Column | str) -> Column:
    c = _c(c)
    return F.when(~_bool_word(c).isin(*TRUE_WORDS, *FALSE_WORDS), F.lit(NOT_BOOLEAN))


def parse_bool(c: Column | str) -> Column:
    w = _bool_word(_c(c))
    return F.when(w.isin(*TRUE_WORDS), F.lit(True)).when(w.isin(*FALSE_WORDS), F.lit(False))


def parse_timestamp(c: Column | str) -> Column:
    c = _c(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def timestamp_problem(c: Column | str) -> Column:
    c = _c(c)
    return F.when(c.isNotNull() & parse_timestamp(c).isNull(), F.lit(NOT_TIMESTAMP))


def name_problem(c: Column | str, max_length: int = S.MAX_NAME_LENGTH) -> Column:
    return F.when(F.length(_c(c)) > max_length, F.lit(TOO_LONG))


def parse_name(c: Column | str, max_length: int = S.MAX_NAME_LENGTH) -> Column:
    c = _c(c)
    return F.when(F.length(c) <= max_length, c)


# Rule kinds by field, per staged entity.
RULES = {
    "int": (int32_problem, parse_int32),
    "bool": (bool_problem, parse_bool),
    "timestamp": (timestamp_problem, parse_timestamp),
    "name": (name_problem, parse_name),
}
SESSION_RULES = {
    "user_id": "int", "id": "int", "active": "bool", "page_name": "name",
    "last_activity_at": "timestamp", "created_at": "timestamp", "updated_at": "timestamp",
}
EVENT_RULES = {
    "user_id": "int", "id": "int", "event_name": "name", "page_id": "int",
    "created_at": "timestamp",
}
ENTITY_RULES = {"sessions": SESSION_RULES, "events": EVENT_RULES}


def problem(field: str, rules: dict[str, str]) -> Column:
    return RULES[rules[field]][0](field)


def parsed(field: str, rules: dict[str, str]) -> Column:
    return RULES[rules[field]][1](field)
