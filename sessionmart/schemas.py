"""Fixed schemas, keys and length limits of every table the library reads or writes.

Ids are 64-bit in storage; the staged text is checked against the 32-bit
range of the source databases before it is cast (see ``functions.text_rules``).
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
BOOL = T.BooleanType()
NTZ = T.TimestampNTZType()
DATE = T.DateType()
AMOUNT = T.DecimalType(18, 4)
RATE = T.DecimalType(18, 8)
USD_AMOUNT = T.DecimalType(37, 12)
USD_TOTAL = T.DecimalType(38, 12)


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Warehouse tables.
SESSIONS = _struct(
    ("project", STRING, False), ("user_id", LONG, False), ("id", LONG, False),
    ("active", BOOL, False), ("page_name", STRING, False),
    ("last_activity_at", NTZ, False), ("created_at", NTZ, False), ("updated_at", NTZ, False),
)
EVENTS = _struct(
    ("user_id", LONG, False), ("id", LONG, False), ("project", STRING, False),
    ("event_name", STRING, False), ("page_id", LONG, False), ("created_at", NTZ, False),
)
PAGES = _struct(("id", LONG, False), ("name", STRING, False), ("created_at", NTZ, False))
PAYMENTS = _struct(
    ("project", STRING, False), ("id", LONG, False), ("user_id", LONG, False),
    ("created_at", NTZ, False), ("amount", AMOUNT, False), ("currency", STRING, False),
    ("success", BOOL, True),
)
RATES = _struct(
    ("currency_from", STRING, False), ("currency_to", STRING, False),
    ("exchange_rate", RATE, False), ("currency_date", DATE, False),
)

# Source-database relations (one database per project, so no project column).
SOURCE_SESSIONS = T.StructType([f for f in SESSIONS.fields if f.name != "project"])
SOURCE_EVENTS = T.StructType([f for f in EVENTS.fields if f.name != "project"])

# Raw tables hold the latest loaded batch per project, as typed rows.
SESSIONS_RAW = SESSIONS
EVENTS_RAW = EVENTS

# Staged extracts: batch metadata is typed, every source field is text.
EXTRACT_META = (
    ("extract_id", LONG, False), ("line_no", INT, False),
    ("connection_id", STRING, False), ("extracted_at", NTZ, False),
)
SESSION_FIELDS = ("user_id", "id", "active", "page_name", "last_activity_at", "created_at", "updated_at")
EVENT_FIELDS = ("user_id", "id", "event_name", "page_id", "created_at")
SESSION_EXTRACTS = _struct(*EXTRACT_META, *((f, STRING, True) for f in SESSION_FIELDS))
EVENT_EXTRACTS = _struct(*EXTRACT_META, *((f, STRING, True) for f in EVENT_FIELDS))

# The scheduler's log of attempts to load a staged batch.
BATCH_LOADS = _struct(
    ("load_id", LONG, False), ("extract_id", LONG, False), ("started_at", NTZ, False),
    ("finished_at", NTZ, True),
)

# Weather.
WEATHER_LOCATIONS = _struct(
    ("location_id", LONG, False), ("location", STRING, False),
    ("latitude", T.DoubleType(), False), ("longitude", T.DoubleType(), False),
    ("country", STRING, False),
)
WEATHER_PAYLOADS = _struct(
    ("payload_id", LONG, False), ("location_id", LONG, False), ("fetched_at", NTZ, False),
    ("status", INT, False), ("payload", STRING, False),
)

# Primary keys.
SESSION_KEY = ["project", "user_id", "id"]
USER_KEY = ["project", "user_id"]
EVENT_KEY = ["user_id", "id", "project"]
PAYMENT_KEY = ["project", "id", "user_id"]
RATE_KEY = ["currency_from", "currency_to", "currency_date"]
LINE_KEY = ["extract_id", "line_no"]

# Length limits of the source databases' varchar columns.
MAX_NAME_LENGTH = 50
MAX_PROJECT_LENGTH = 20
MAX_CURRENCY_LENGTH = 10
PROJECT_TAG_LENGTH = 10

# Tables created by ``sources.catalog.create_typed_tables``: name -> (schema, key).
SOURCE_TABLES = {
    "source_user_sessions": (SOURCE_SESSIONS, ["user_id", "id"]),
    "source_pages": (PAGES, ["id"]),
    "source_events": (SOURCE_EVENTS, ["user_id", "id"]),
}
WAREHOUSE_TABLES = {
    "transactions": (PAYMENTS, PAYMENT_KEY),
    "exchange_rates": (RATES, RATE_KEY),
    "user_sessions": (SESSIONS, SESSION_KEY),
    "user_sessions_raw": (SESSIONS_RAW, SESSION_KEY),
    "pages": (PAGES, ["id"]),
    "events": (EVENTS, EVENT_KEY),
    "events_raw": (EVENTS_RAW, EVENT_KEY),
}
