"""Declared schemas of every stored table.

Nothing is inferred: each table is read with the schema below, so a file that
drifts from it fails loudly instead of silently changing types.  Integers are
64-bit and all real numbers are doubles.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "BIGINT": LongType(),
    "STRING": StringType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def schema_of(columns: str) -> StructType:
    """A schema from ``"name TYPE, name TYPE"`` with the scalar types used here."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name.upper()], True))
    return StructType(fields)


SYMBOLS = schema_of(
    "symbol_id BIGINT, symbol STRING, name STRING, board_code STRING, board_id BIGINT, "
    "status STRING, created_date TIMESTAMP_NTZ, modified_date TIMESTAMP_NTZ"
)
SYMBOL_CHANGES = schema_of(
    "symbol_id BIGINT, changed_from STRING, changed_to STRING, date_modified TIMESTAMP_NTZ"
)
SYMBOL_REQUESTS = schema_of("board_code STRING, requested_at TIMESTAMP_NTZ")
POSTS = schema_of(
    "symbol_id BIGINT, post_number BIGINT, subject STRING, username STRING, "
    "post_time TIMESTAMP_NTZ, sentiment_polarity DOUBLE, sentiment_subjectivity DOUBLE"
)
MESSAGES = schema_of(
    "status STRING, message_id BIGINT, board_code STRING, post_number BIGINT, "
    "sentiment_polarity DOUBLE, sentiment_subjectivity DOUBLE, message_date TIMESTAMP_NTZ, "
    "created_date TIMESTAMP_NTZ, updated_date TIMESTAMP_NTZ, error_message STRING"
)
PRICES = schema_of(
    "symbol_id BIGINT, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
)
PRICE_FILES = schema_of("file_name STRING, fetched_at TIMESTAMP_NTZ, body STRING")
LANDED_PAGES = schema_of(
    "kind STRING, symbol_id BIGINT, requested BIGINT, fetched_at TIMESTAMP_NTZ, html STRING"
)
LEXICON = schema_of(
    "word STRING, role STRING, polarity DOUBLE, subjectivity DOUBLE, intensity DOUBLE"
)
APP_PARAMETERS = schema_of("name STRING, value_int BIGINT")
DAILY = schema_of(
    "idx BIGINT, symbol_id BIGINT, date DATE, ohlc_average DOUBLE, dollar_volume DOUBLE, "
    "num_posts BIGINT, defined_target DOUBLE, pred_eligible BOOLEAN, working_train BOOLEAN, "
    "working_validation BOOLEAN, model_development_train BOOLEAN, "
    "model_development_test BOOLEAN, model_development_prediction DOUBLE, "
    "final_train BOOLEAN, final_validation BOOLEAN, final_prediction DOUBLE, "
    "created_date TIMESTAMP_NTZ, modified_date TIMESTAMP_NTZ"
)
SIGNAL_LOG = schema_of("date DATE, symbol STRING")
OUTBOX = schema_of(
    "topic STRING, date DATE, symbol_id BIGINT, requested BIGINT, subject STRING, body STRING, content_type STRING"
)
RANKINGS = schema_of("kind STRING, snapshot_date DATE, rank BIGINT, board_code STRING")
SCORES = schema_of(
    "model STRING, param_value STRING, train_auc DOUBLE, test_auc DOUBLE, "
    "train_recall DOUBLE, test_recall DOUBLE, train_precision DOUBLE, test_precision DOUBLE"
)

TABLES = {
    "symbols": SYMBOLS,
    "symbol_changes": SYMBOL_CHANGES,
    "symbol_requests": SYMBOL_REQUESTS,
    "posts": POSTS,
    "messages": MESSAGES,
    "prices": PRICES,
    "price_archive": PRICES,
    "price_files": PRICE_FILES,
    "next_files": PRICE_FILES,
    "landed_pages": LANDED_PAGES,
    "next_pages": LANDED_PAGES,
    "lexicon": LEXICON,
    "app_parameters": APP_PARAMETERS,
    "daily": DAILY,
    "signal_log": SIGNAL_LOG,
    "rankings": RANKINGS,
    "scores": SCORES,
}

# Declared length limits of string columns, in characters.
LENGTH_LIMITS = {
    "symbols": {"symbol": 10, "status": 10, "name": 255, "board_code": 255},
    "symbol_changes": {"changed_from": 10, "changed_to": 10},
    "posts": {"subject": 255, "username": 100},
    "messages": {"status": 20, "board_code": 255},
}

# Key columns of the keyed tables.
KEYS = {
    "symbols": ["symbol"],
    "posts": ["symbol_id", "post_number"],
    "messages": ["message_id"],
    "prices": ["symbol_id", "date"],
    "daily": ["symbol_id", "date"],
}

# Column names of the three daily measures, in feature-block order.
MEASURES = ["ohlc_average", "dollar_volume", "num_posts"]
