"""Fixed schemas, enumerations, defaults and limits of the service's tables.

Every table is read under its declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(10, 2)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw inputs as the jobs receive them.
RAW_SCHEMAS: dict[str, StructType] = {
    "studios": _struct(
        ("studio_id", LongType()), ("studio_name", StringType()), ("country", StringType()),
        ("contract_active", BooleanType()), ("contract_start", DateType()),
        ("contract_end", DateType()),
    ),
    "titles": _struct(
        ("title_id", LongType()), ("studio_id", LongType()), ("title_name", StringType()),
        ("kind", StringType()), ("rating", IntegerType()), ("release_year", IntegerType()),
        ("active", BooleanType()), ("removed_at", TimestampNTZType()),
    ),
    "movies": _struct(("movie_id", LongType()), ("duration_s", LongType())),
    "series": _struct(("series_id", LongType()), ("season_count", IntegerType())),
    "episodes": _struct(
        ("episode_id", LongType()), ("series_id", LongType()), ("season_no", IntegerType()),
        ("episode_no", IntegerType()), ("episode_name", StringType()), ("duration_s", LongType()),
    ),
    "subscribers": _struct(
        ("subscriber_id", LongType()), ("full_name", StringType()), ("email", StringType()),
        ("tax_id", StringType()), ("state", StringType()), ("payment_method", StringType()),
        ("status", StringType()), ("balance", MONEY), ("created_at", TimestampNTZType()),
    ),
    "profiles": _struct(
        ("profile_id", LongType()), ("subscriber_id", LongType()), ("display_name", StringType()),
        ("birth_date", DateType()), ("is_kids", BooleanType()), ("max_rating", IntegerType()),
        ("created_at", TimestampNTZType()),
    ),
    "progress": _struct(
        ("seq", LongType()), ("event_ts", TimestampNTZType()), ("profile_id", LongType()),
        ("movie_id", LongType()), ("episode_id", LongType()), ("position_s", LongType()),
        ("completed", BooleanType()),
    ),
    "plays": _struct(
        ("play_id", LongType()), ("profile_id", LongType()), ("movie_id", LongType()),
        ("episode_id", LongType()), ("ip", StringType()), ("device", StringType()),
        ("event_at", TimestampType()),
    ),
    "payments": _struct(
        ("seq", LongType()), ("subscriber_id", LongType()), ("kind", StringType()),
        ("amount", MONEY), ("description", StringType()), ("recorded_at", TimestampNTZType()),
    ),
    "change_requests": _struct(
        ("request_id", LongType()), ("role", StringType()), ("target_table", StringType()),
        ("op", StringType()), ("target_id", LongType()),
        ("columns", ArrayType(StringType())), ("new_values", ArrayType(StringType())),
        ("requested_at", TimestampNTZType()),
    ),
}

# Derived tables.
SESSIONS = _struct(
    ("session_id", LongType()), ("profile_id", LongType()), ("movie_id", LongType()),
    ("episode_id", LongType()), ("position_s", LongType()), ("completed", BooleanType()),
    ("started_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
)
SESSION_COLUMNS = [f.name for f in SESSIONS.fields]

# A stored session with its key and the last progress row applied to it.
SESSION_STATE = _struct(
    ("profile_id", LongType()), ("item_kind", StringType()), ("item_id", LongType()),
    ("session_id", LongType()), ("position_s", LongType()), ("completed", BooleanType()),
    ("started_at", TimestampNTZType()), ("updated_at", TimestampNTZType()), ("last_seq", LongType()),
)

WATCH_LEDGER = _struct(
    ("entry_id", LongType()), ("profile_id", LongType()), ("movie_id", LongType()),
    ("episode_id", LongType()), ("watched_s", LongType()), ("recorded_at", TimestampNTZType()),
)
LEDGER_COLUMNS = [f.name for f in WATCH_LEDGER.fields]

ACCESS_LOG = _struct(
    ("log_id", LongType()), ("play_id", LongType()), ("profile_id", LongType()),
    ("movie_id", LongType()), ("episode_id", LongType()), ("ip", StringType()),
    ("device", StringType()), ("event_at", TimestampType()),
)
ACCESS_LOG_COLUMNS = [f.name for f in ACCESS_LOG.fields]

TRANSACTIONS = _struct(
    ("txn_id", LongType()), ("subscriber_id", LongType()), ("kind", StringType()),
    ("amount", MONEY), ("recorded_at", TimestampNTZType()),
)

PAYMENT_RESULTS = _struct(
    ("seq", LongType()), ("subscriber_id", LongType()), ("kind", StringType()),
    ("amount", MONEY), ("status", StringType()), ("balance_after", MONEY),
    ("recorded_at", TimestampNTZType()),
)
PAYMENT_RESULT_COLUMNS = [f.name for f in PAYMENT_RESULTS.fields]

VALIDATION_RESULT_COLUMNS = ["status", "rules"]

# Primary key of each raw table (for feeds: the delivery key whose copies are
# identical rows).
PRIMARY_KEYS = {
    "studios": "studio_id",
    "titles": "title_id",
    "movies": "movie_id",
    "series": "series_id",
    "episodes": "episode_id",
    "subscribers": "subscriber_id",
    "profiles": "profile_id",
    "progress": "seq",
    "plays": "play_id",
    "payments": "seq",
    "change_requests": "request_id",
}

# Enumerated values, in declaration order.
PAYMENT_METHODS = ["CARTAO_CREDITO", "BOLETO", "PIX", "PAYPAL"]
SUBSCRIPTION_STATUSES = ["ATIVA", "INADIMPLENTE", "CANCELADA"]
TITLE_KINDS = ["FILME", "SERIE"]
DEVICES = ["SMART_TV", "SMARTPHONE", "TABLET", "WEB", "CONSOLE", "OUTRO"]
TRANSACTION_KINDS = ["CREDITO", "DEBITO"]

# Item kinds of a playable item: a movie, or an episode of a series.
ITEM_MOVIE = "FILME"
ITEM_EPISODE = "EPISODIO"

# Column limits: unsigned integer ranges, text lengths in characters, money.
UINT8_MAX = 255
UINT16_MAX = 65535
UINT32_MAX = 4294967295
BALANCE_MAX = "99999999.99"
MAX_PROFILES_PER_SUBSCRIBER = 5

TEXT_LIMITS = {
    "subscribers": {"full_name": 150, "email": 150, "tax_id": 11},
    "profiles": {"display_name": 80},
    "studios": {"studio_name": 150, "country": 60},
    "titles": {"title_name": 200},
    "episodes": {"episode_name": 200},
    "plays": {"ip": 45},
    "payments": {"description": 200},
}

# Column defaults applied when an insert omits a column.  ``"now"`` stands for
# the insert time, which every job takes as a parameter.
DEFAULTS = {
    "subscribers": {"payment_method": "CARTAO_CREDITO", "status": "ATIVA", "balance": "0.00",
                    "created_at": "now"},
    "profiles": {"is_kids": False, "max_rating": 18, "created_at": "now"},
    "studios": {"contract_active": True},
    "titles": {"rating": 0, "active": True},
    "series": {"season_count": 1},
    "sessions": {"position_s": 0, "completed": False, "started_at": "now", "updated_at": "now"},
    "watch_ledger": {"recorded_at": "now"},
    "access_logs": {"event_at": "now"},
    "transactions": {"recorded_at": "now"},
}

TABLE_SCHEMAS: dict[str, StructType] = {
    **RAW_SCHEMAS,
    "sessions": SESSIONS,
    "watch_ledger": WATCH_LEDGER,
    "access_logs": ACCESS_LOG,
}
