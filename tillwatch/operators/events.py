"""Conversions between history rows, typed events and JSON messages."""

import secrets
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    from_json,
    get,
    isnull,
    lit,
    map_keys,
    regexp_replace,
    size,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tillwatch.functions.clock import MICROS_PER_SECOND, parse_iso_time, utc_date
from tillwatch.functions.columns import (
    any_of,
    with_pushdown_barrier,
    finite_or_null,
    is_finite,
)
from tillwatch.schemas import (
    DOUBLE,
    EVENT_COLUMNS,
    MESSAGE_COLUMNS,
    MONEY_COLUMNS,
    PAYMENT_COLUMNS,
    STRING,
    build_schema,
)

# Key fields required to store an event, mapped to the reject reason used when they are null.
KEY_FIELDS = {
    "transaction_id": "missing_transaction_id",
    "event_time": "bad_event_time",
    "name_orig": "missing_name_orig",
}

# Default values for missing feature inputs.
INPUT_DEFAULTS = {
    "amount": 0.0,
    "oldbalance_org": 0.0,
    "newbalance_orig": 0.0,
    "name_dest": "",
    "oldbalance_dest": 0.0,
    "newbalance_dest": 0.0,
    "type": "",
}

# Maximum number of topic partitions that an arrival_id can encode.
MAX_PARTITIONS = 100_000

_WIRE_SCHEMA = build_schema(**{**EVENT_COLUMNS, "event_time": STRING})
_READ_OPTIONS = {"allowSingleQuotes": "false"}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
# The sentinel is random so that producers cannot include it in a message.
_END_MARKER = secrets.token_hex(16)


def _parse_event_json(json_col: Column) -> Column:
    # from_json ignores trailing text and reports malformed JSON the same way as a type mismatch. Wrapping it in an
    # array distinguishes them in one parse: the sentinel is the second element only after exactly one complete value.
    return from_json(
        concat(lit("["), json_col, lit(f',{{"_end":"{_END_MARKER}"}}]')),
        ArrayType(StructType([*_WIRE_SCHEMA, *build_schema(_end=STRING)])),
        _READ_OPTIONS,
    )


def _parse_unquoted_amounts(json_col: str) -> Column:
    """Parse the monetary fields of a JSON object as _<name>, returning null for quoted values.

    Spark parses a quoted "NaN" or "Infinity" as a number. Prefixing every string with _ prevents this.
    """
    schema = build_schema(**{f"_{name}": DOUBLE for name in MONEY_COLUMNS})
    return from_json(
        regexp_replace(json_col, _JSON_STRING, '"_$1"'), schema, _READ_OPTIONS
    )


def _with_parsed_event(messages: DataFrame) -> DataFrame:
    """Parse msg_value into `_event`, which is null unless the value is exactly one complete JSON object."""
    parsed, sentinel = (get("_items", i) for i in (0, 1))
    is_well_formed = (
        (size("_items") == 2) & parsed.isNotNull() & (sentinel["_end"] == _END_MARKER)
    )
    # Only non-finite amounts, which are rare, trigger a second parse.
    reparsed = _parse_unquoted_amounts("msg_value")
    amounts = {
        name: when(~is_finite(parsed[name]), reparsed[f"_{name}"]).otherwise(
            parsed[name]
        )
        for name in MONEY_COLUMNS
    }
    event = struct(
        *(amounts.get(name, parsed[name]).alias(name) for name in EVENT_COLUMNS)
    )
    with_items = messages.withColumn(
        "_items", with_pushdown_barrier(_parse_event_json(col("msg_value")))
    )
    return with_items.select(
        *messages.columns, when(is_well_formed, event).alias("_event")
    )


def derive_event_date(events: DataFrame) -> DataFrame:
    """Parse event_time from ISO-8601 into a timestamp (null if invalid) and add its UTC date as txn_date."""
    return (
        events.withColumn(
            "_time", with_pushdown_barrier(parse_iso_time(col("event_time")))
        )
        .withColumn("event_time", col("_time"))
        .select(*events.columns, utc_date("event_time").alias("txn_date"))
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Add the 13 event fields, txn_date and reject_reason to each message, without dropping any rows.

    A field that is missing or has the wrong type becomes null without affecting the others.
    reject_reason is null if the message can be stored.
    """
    event = col("_event")
    flattened = _with_parsed_event(messages).withColumns(
        {name: event[name] for name in EVENT_COLUMNS}
    )
    reject_reason = when(event.isNull(), "not_json_object")
    for name, reason_code in KEY_FIELDS.items():
        reject_reason = reject_reason.when(isnull(name), reason_code)
    return (
        derive_event_date(flattened)
        .withColumn("reject_reason", reject_reason)
        .drop("_event")
    )


def filter_accepted_events(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that can be stored, including late or anomalous events."""
    return decoded.filter(isnull("reject_reason")).drop(
        "reject_reason", "msg_key", "msg_value"
    )


def filter_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the raw rejected messages with their reject reasons."""
    reject_reason = col("reject_reason")
    return decoded.filter(reject_reason.isNotNull()).select(
        *MESSAGE_COLUMNS, reject_reason.alias("reason")
    )


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Convert a topic's valid messages to an event feed, deriving arrival_id from offset and partition."""
    arrival_id = col("msg_offset") * MAX_PARTITIONS + col("partition_no")
    return filter_accepted_events(decode_events(messages)).select(
        arrival_id.alias("arrival_id"), "arrived_at", *EVENT_COLUMNS
    )


def apply_event_defaults(messages: DataFrame) -> DataFrame:
    """Extract the feature inputs from each JSON object, filling in defaults for missing keys.

    A key that is present keeps its value, even if null. The scorer does not use these defaults
    because they make a missing balance look like a bookkeeping error.
    """
    event = col("_event")
    # Only messages with a null input, which are rare, are parsed again to get their keys.
    has_null = any_of(event[name].isNull() for name in INPUT_DEFAULTS)
    keys = when(
        has_null, map_keys(from_json("msg_value", "map<string,string>", _READ_OPTIONS))
    )
    inputs = [
        when(~array_contains("_keys", name), default).otherwise(event[name]).alias(name)
        for name, default in INPUT_DEFAULTS.items()
    ]
    parsed_messages = _with_parsed_event(messages).filter(event.isNotNull())
    return parsed_messages.withColumn("_keys", keys).select(
        "partition_no", "msg_offset", *inputs
    )


def event_time_at_rate(sequence_no: Column, start: datetime, rate: float) -> Column:
    """Compute the event time for a zero-based sequence number at `rate` events per second."""
    if not rate > 0:
        raise ValueError(f"The rate must be positive: {rate}")
    return timestamp_micros(
        unix_micros(lit(start)) + floor(sequence_no * (MICROS_PER_SECOND / rate))
    )


def history_to_events(history: DataFrame, event_time: Column) -> DataFrame:
    """Convert history rows to events, building transaction_id from sender, step and epoch milliseconds."""
    sender = coalesce("name_orig", lit(""))
    return history.select(
        concat_ws("-", sender, "step", unix_millis(event_time)).alias("transaction_id"),
        event_time.alias("event_time"),
        *PAYMENT_COLUMNS,
        col("is_fraud").alias("is_fraud_label"),
        col("is_flagged_fraud").alias("is_flagged_fraud_label"),
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Add msg_key (the sender) and msg_value (the 13 event fields as strict JSON with explicit nulls)."""
    fields = [
        finite_or_null(name).alias(name) if name in MONEY_COLUMNS else name
        for name in EVENT_COLUMNS
    ]
    payload = to_json(struct(*fields), _WRITE_OPTIONS)
    return events.withColumns({"msg_key": col("name_orig"), "msg_value": payload})
