"""Tests for message encoding and decoding. All malformed messages are synthetic."""

import json
import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import (
    NOON,
    PAYMENT,
    assert_same_rows,
    at,
    collect_column,
    build_event_json,
    create_messages_df,
    only,
    records,
    table,
)
from tillwatch.operators import events
from tillwatch.schemas import EVENT_COLUMNS


def decode_messages(spark, payloads):
    return events.decode_events(create_messages_df(spark, payloads))


def test_encode_decode_round_trip(spark, like_a_cluster):
    rows = [
        {
            **PAYMENT,
            "transaction_id": "a",
            "event_time": at(0.000001),
            "is_fraud_label": 1,
        },
        {
            **PAYMENT,
            "name_orig": ' "\\\n\U0001f600',
            "name_dest": "",
            "amount": 0.1 + 0.2,
            "step": -(2**31),
        },
        {
            "amount": 5e-324,
            "oldbalance_org": 1.7e308,
            "name_dest": '"amount": "NaN"',
            "name_orig": "C" * 50_000,
        },
        {},
    ]
    events_df = table(spark, "txn_events", rows).select(*EVENT_COLUMNS)
    decoded_df = events.decode_events(
        events.encode_events(events_df).select("msg_value")
    )
    assert_same_rows(decoded_df.select(*EVENT_COLUMNS), events_df)


def test_encodes_strict_json_with_all_fields(spark, like_a_cluster):
    events_df = table(
        spark,
        "txn_events",
        [{"event_time": NOON, "amount": math.nan, "name_orig": "C1"}],
    )
    message = only(events.encode_events(events_df))
    expected = {
        **dict.fromkeys(EVENT_COLUMNS),
        "event_time": "2024-04-01T12:00:00.000000+00:00",
        "name_orig": "C1",
    }
    assert json.loads(message["msg_value"]) == expected
    assert message["msg_key"] == "C1"


def test_rejects_payloads_that_are_not_a_single_json_object(spark):
    valid_json = build_event_json()
    malformed = [
        None,
        "",
        "junk",
        "null",
        valid_json[:-1],
        f"[{valid_json}]",
        f"{valid_json},{valid_json}",
        f"{valid_json} x",
        json.dumps(valid_json),
    ]
    rows = records(decode_messages(spark, malformed))
    assert [row["reject_reason"] for row in rows] == ["not_json_object"] * len(
        malformed
    )
    assert {row[name] for row in rows for name in EVENT_COLUMNS} == {None}


@pytest.mark.parametrize(
    ("field", "value"),
    [
        ("step", "7"),
        ("step", 7.0),
        ("step", 2**31),
        ("amount", "12.5"),
        ("amount", "NaN"),
        ("amount", {"amount": 1}),
    ],
)
def test_type_mismatch_nulls_only_the_affected_field(spark, field, value):
    row = only(decode_messages(spark, [build_event_json(**{field: value})]))
    assert {name: row[name] for name in PAYMENT} == {**PAYMENT, field: None}


def test_rejects_message_truncated_at_any_position(spark):
    payload = build_event_json(
        step="mistyped", amount={"parts": [1, {}]}, client=[{"items": []}]
    )
    reasons = collect_column(
        decode_messages(spark, [payload[:size] for size in range(len(payload) + 1)]),
        "reject_reason",
    )
    assert reasons == ["not_json_object"] * len(payload) + [None]


def test_unquoted_nan_decodes_to_nan_and_quoted_nan_to_null(spark):
    row = only(
        decode_messages(
            spark,
            [
                build_event_json(
                    amount=math.nan, oldbalance_org="NaN", extra={"amount": "NaN"}
                )
            ],
        )
    )
    assert math.isnan(row["amount"])
    assert row["oldbalance_org"] is None


def test_quoted_nan_is_null_even_when_escaped_and_preserved_in_string_fields(spark):
    nested = build_event_json(
        amount=math.nan, type={"amount": "NaN"}, name_dest='\\"' * 20_000
    )
    escaped = build_event_json(amount="NaN").replace('"NaN"', '"\\u004eaN"')
    nested_row, escaped_row = records(decode_messages(spark, [nested, escaped]))
    assert math.isnan(nested_row["amount"]) and json.loads(nested_row["type"]) == {
        "amount": "NaN"
    }
    assert (escaped_row["amount"], escaped_row["oldbalance_org"]) == (
        None,
        PAYMENT["oldbalance_org"],
    )


def test_rejects_json_injection_into_parser_wrapper(spark):
    valid_json = build_event_json()
    malformed = [
        valid_json + '],"x":[1',
        valid_json + '],"complete":true} junk',
        '],"items":[' + valid_json,
        valid_json + ',{"_end":""}]',
    ]
    assert collect_column(decode_messages(spark, malformed), "reject_reason") == [
        "not_json_object"
    ] * len(malformed)


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


JSON_FRAGMENTS = [*'[]{}",: \\1', '"x":', '"step":', '"_end":', "null", "{}"]
JSON_NOISE_STRATEGY = st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=4).map("".join)
PAYLOAD_STRATEGY = st.sampled_from(
    [
        build_event_json(),
        build_event_json(step=[1]),
        build_event_json()[:-1],
        '{"amount":',
        "{}",
        "",
    ]
)


@settings(
    deadline=None,
    max_examples=15,
    suppress_health_check=["large_base_example", "data_too_large", "too_slow"],
)
@given(
    values=st.lists(
        st.tuples(JSON_NOISE_STRATEGY, PAYLOAD_STRATEGY, JSON_NOISE_STRATEGY).map(
            "".join
        ),
        min_size=150,
        max_size=150,
    )
)
def test_json_object_validation_matches_python_parser(spark, values):
    reasons = collect_column(decode_messages(spark, values), "reject_reason")
    assert [
        value
        for value, reason in zip(values, reasons)
        if (reason != "not_json_object") != is_json_object(value)
    ] == []


def test_parses_timestamps_strictly_and_derives_utc_date(spark, like_a_cluster):
    valid = ["2024-01-01T23:30:00-02:00", "2024-01-02T01:30:00"]
    invalid = [
        "2024-01-02",
        "2024-02-30T00:00:00Z",
        "2024-01-02T01:30:00+24:00",
        "12024-01-02T01:30:00Z",
    ]
    decoded_df = decode_messages(
        spark, [build_event_json(event_time=text) for text in valid + invalid]
    )
    assert (
        collect_column(decoded_df, "event_time")
        == [datetime(2024, 1, 2, 1, 30, tzinfo=UTC)] * 2 + [None] * 4
    )
    assert collect_column(decoded_df, "txn_date") == [date(2024, 1, 2)] * 2 + [None] * 4


def test_utc_offset_can_shift_date_outside_years_1_to_9999(spark):
    timestamps = ["9999-12-31T23:30:00-02:00", "0001-01-01T00:00:00+01:00"]
    decoded_df = decode_messages(
        spark, [build_event_json(event_time=text) for text in timestamps]
    )
    actual = decoded_df.select(
        col("txn_date").cast("string"), "reject_reason"
    ).collect()
    assert actual == [("+10000-01-01", None), ("0000-12-31", None)]


def test_messages_are_accepted_or_rejected_with_first_validation_error(spark):
    payloads = [
        "{}",
        build_event_json(event_time="soon", name_orig=None),
        build_event_json(name_orig=None),
        build_event_json(name_orig="", transaction_id="", amount="lots"),
    ]
    rejected_df = events.filter_rejected_messages(decode_messages(spark, payloads))
    assert collect_column(rejected_df, "reason") == [
        "missing_transaction_id",
        "bad_event_time",
        "missing_name_orig",
    ]
    assert collect_column(rejected_df, "msg_value") == payloads[:3]
    assert collect_column(
        events.filter_accepted_events(decode_messages(spark, payloads)), "msg_offset"
    ) == [3]


def test_defaults_apply_only_to_missing_keys(spark):
    payload = '{"amount": null, "oldbalance_org": "1", "name_dest": " M1", "client": {"type": "APP"}}'
    row = only(events.apply_event_defaults(create_messages_df(spark, [payload, "[]"])))
    expected = {
        **events.INPUT_DEFAULTS,
        "amount": None,
        "oldbalance_org": None,
        "name_dest": " M1",
    }
    assert {name: row[name] for name in expected} == expected


def test_history_to_events_assigns_rate_based_timestamps_and_ids(spark):
    rows = [
        {**PAYMENT, "row_id": 0, "is_fraud": 1},
        {**PAYMENT, "row_id": 3, "name_orig": None},
    ]
    events_df = events.history_to_events(
        table(spark, "txn_history", rows),
        events.event_time_at_rate(col("row_id"), NOON, rate=200),
    )
    assert collect_column(events_df, "event_time") == [NOON, at(0.015)]
    assert collect_column(events_df, "transaction_id") == [
        "C1-1-1711972800000",
        "-1-1711972800015",
    ]
    assert collect_column(events_df, "is_fraud_label") == [1, None]


def test_event_rate_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        events.event_time_at_rate(lit(0), NOON, rate=0)
