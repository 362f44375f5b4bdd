"""Tests for message parsing and serialization. All messages, including corrupted ones, are synthetic."""

import json
import random
from datetime import datetime

import pytest

from riskloom.functions.sql import to_ddl
from riskloom.operators.events import (
    extract_events,
    profile_field_quality,
    parse_messages,
    find_unknown_fields,
)
from riskloom.operators.messages import describe_messages, to_messages, to_payloads
from riskloom.plans.messaging import encode_json
from riskloom.schema import MESSAGE_SCHEMA
from tests.support import INF, NAN, assert_rows_equal, get_physical_plan

FIELDS = {"amount": "double", "count": "int", "note": "string"}


@pytest.fixture
def messages(table):
    def build(values):
        encoded = [
            value.encode() if isinstance(value, str) else value for value in values
        ]
        rows = [
            (0, offset, datetime(2024, 1, 1 + offset % 28), b"0", value)
            for offset, value in enumerate(encoded)
        ]
        return table(to_ddl(MESSAGE_SCHEMA), *rows)

    return build


def collect_parse_results(messages_df):
    """For each message in order, its reason or its ``(transactionid, amount, count, note)``."""
    rows = (
        parse_messages(messages_df, FIELDS)
        .orderBy("msg_offset")
        .select("reason", "event")
        .collect()
    )
    return [
        reason or tuple(event[name] for name in ("transactionid", *FIELDS))
        for reason, event in rows
    ]


def test_rejected_messages_get_first_matching_reason(messages):
    expected = {
        "empty": [None, b""],
        "malformed": [
            *(
                " ",
                "ping",
                "42",
                "null",
                '"text"',
                '[{"transactionid": 1}]',
                '{"transactionid": 1, "amount": 2',
            ),
            *(
                '{"transactionid": 1} x',
                '{"transactionid": 1}{}',
                '{"transactionid": 1},{}',
                '{"transactionid": 1}]',
            ),
            *(
                "{'transactionid': 1}",
                '{"transactionid": 1,}',
                '{"transactionid": 01}',
                '{"transactionid": 1},0]',
            ),
            *(
                '{"transactionid": 1, "amount": Infinity}',
                '{"transactionid": 1, "amount": -NaN}',
            ),
            *(
                '{"transactionid": 1, "note": "cut\n}',
                '{"transactionid": 1, "x": "\\q"}',
            ),
            b'{"transactionid": 1, "note": "\xff"}',
        ],
        "no_key": [
            *("{}", '{"TransactionID": 1}', '{"trace": {"transactionid": 1}}'),
            *(
                f'{{"transactionid": {key}}}'
                for key in ("null", "NaN", '"1"', "1.0", "1e3", "[1]", "true", 2**63)
            ),
            '{"transactionid": 1, "transactionid": "1"}',
        ],
    }
    cases = [(value, reason) for reason, values in expected.items() for value in values]
    values = [value for value, _ in cases]
    assert list(zip(values, collect_parse_results(messages(values)))) == cases


def test_missing_or_mistyped_field_is_null_without_affecting_other_fields(messages):
    cases = {
        '"amount": 2, "count": 3, "note": "x"': (2.0, 3, "x"),
        '"amount": NaN, "count": NaN, "note": NaN': (None, None, None),
        '"amount": "NaN", "count": "3", "note": "NaN"': (None, None, "NaN"),
        '"amount": "12.5", "count": 3.0, "note": "\\"NaN\\""': (None, None, '"NaN"'),
        '"amount": [1, 2], "count": 2147483648, "note": "a\\\\", "x": NaN': (
            None,
            None,
            "a\\",
        ),
        '"amount": {"count": 5}, "count": -4, "note": "x: NaN, }"': (
            None,
            -4,
            "x: NaN, }",
        ),
        '"Amount": 1, "count": true, "note": [1,true]': (None, None, "[1,true]"),
        '"amount": 1, "amount": 2, "count": 1, "count": "2", "note": "a", "note": null': (
            2.0,
            None,
            None,
        ),
        '\n\t"n\\u006fte" :\r\n"\\u00e9\\ud83d\\udcb3" ': (None, None, "é\U0001f4b3"),
    }
    parsed = collect_parse_results(
        messages(f' {{{fragment}, "transactionid": 9}}\n' for fragment in cases)
    )
    assert parsed == [(9, *fields) for fields in cases.values()]


def test_long_strings_are_parsed_without_truncation(messages):
    note = 'NaN "quoted" \\ ' * 200_000
    value = json.dumps(
        {"transactionid": 1, "note": note, "amount": NAN, "nested": {"values": [NAN]}}
    )
    assert collect_parse_results(messages([value])) == [(1, None, None, note)]


def _reference_parse_event(text):
    def reject_infinity(constant):
        if constant != "NaN":
            raise ValueError(constant)

    def int_or_none(value, bits):
        return (
            value
            if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
            else None
        )

    try:
        record = json.loads(text, parse_constant=reject_infinity)
    except ValueError:
        return "malformed"
    if not isinstance(record, dict):
        return "malformed"
    key = int_or_none(record.get("transactionid"), 64)
    amount = record.get("amount")
    note = record.get("note")
    if key is None:
        return "no_key"
    if not isinstance(note, str | None):
        note = json.dumps(note, separators=(",", ":"), ensure_ascii=False)
    return (
        key,
        float(amount) if type(amount) in (int, float) else None,
        int_or_none(record.get("count"), 32),
        note,
    )


def test_parsing_fuzzed_messages_matches_strict_json_parser(messages):
    rng = random.Random(3)
    note_literals = [
        "NaN",
        "null",
        '"NaN"',
        '"a\\"b"',
        '"\\\\"',
        '"}"',
        '"7"',
        '""',
        "true",
    ]
    all_literals = [
        *note_literals,
        "7",
        "-3",
        "2.5",
        "4.0",
        "99999999999",
        "[NaN]",
        '{"count": 1}',
    ]

    def generate_fuzzed_message():
        names = [
            "transactionid",
            *rng.choices(
                ["transactionid", "amount", "count", "note", "x"], k=rng.randint(0, 6)
            ),
        ]
        values = [
            "5",
            *[
                rng.choice(note_literals if name == "note" else all_literals)
                for name in names[1:]
            ],
        ]
        text = (
            "{"
            + ", ".join(f'"{name}": {value}' for name, value in zip(names, values))
            + "}"
        )
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(['"', "\\", "{", "}", "]", ",", "\n", "N", ""])
                + text[index + 1 :]
            )
        return text

    values = [generate_fuzzed_message() for _ in range(4000)]
    results = collect_parse_results(messages(values))
    assert [
        (text, result)
        for text, result in zip(values, results)
        if result != _reference_parse_event(text)
    ] == []


def test_filtering_events_does_not_reparse_messages(spark, tiny_dir):
    events_df = extract_events(
        spark.read.parquet(f"{tiny_dir}/payment_messages.parquet"), FIELDS
    )
    assert (
        get_physical_plan(events_df.filter("amount > 1 AND note = 'x'")).count(
            "tryValidateUTF8String"
        )
        == 1
    )


def test_field_quality_distinguishes_missing_from_mistyped_values(messages):
    fragments = [
        '"amount": 1, "note": 5',
        '"amount": "1", "count": NaN',
        '"amount": null, "count": 1.5',
    ]
    report_df = profile_field_quality(
        messages(
            [*(f'{{"transactionid": 1, {x}}}' for x in fragments), '{"amount": "1"}']
        ),
        FIELDS,
    )
    assert_rows_equal(
        report_df, [("amount", 1, 1, 1), ("count", 0, 2, 1), ("note", 1, 2, 0)]
    )
    assert_rows_equal(
        profile_field_quality(messages([]), FIELDS),
        [(name, 0, 0, 0) for name in FIELDS],
    )


def test_unknown_fields_are_top_level_and_counted_once_per_event(messages):
    values = [
        '{"transactionid": 1, "x": NaN, "x": 2, "Note": {"y": 1}}',
        '{"transactionid": 1, "x": null}',
        '{"z": 1}',
    ]
    day1 = datetime(2024, 1, 1)
    day2 = datetime(2024, 1, 2)
    assert_rows_equal(
        find_unknown_fields(messages(values), FIELDS),
        [("x", 2, day1, day2), ("Note", 1, day1, day1)],
    )


def test_payloads_are_strict_json_with_every_column(table):
    df = table(
        "transactionid bigint, a double, `b.c` float, d string",
        (1, NAN, -INF, None),
        (2, 0.1, 2.0, 'é\n"07'),
    )
    assert_rows_equal(
        to_payloads(df),
        [
            (1, '{"transactionid":1,"a":null,"b.c":null,"d":null}', 3),
            (2, '{"transactionid":2,"a":0.1,"b.c":2.0,"d":"é\\n\\"07"}', 0),
        ],
    )


def test_message_values_round_trip_without_precision_loss(table):
    amounts = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, 1e21, 123456789.125]
    df = table(
        "transactionid bigint, amount double",
        *[(2**63 - 1, amount) for amount in amounts],
    )
    decoded_rows = describe_messages(to_messages(df), dict(df.dtypes)).collect()
    assert [(row.transactionid, row.amount) for row in decoded_rows] == [
        (2**63 - 1, amount) for amount in amounts
    ]


def test_identity_rows_round_trip_through_json(spark, data_dir, duck):
    source = duck.table("train_identity")
    encoded = encode_json(spark, data_dir).collect()
    parsed = [json.loads(row.payload, parse_constant=pytest.fail) for row in encoded]
    assert all(list(record) == source.columns for record in parsed)
    assert [row.null_fields for row in encoded] == [
        list(record.values()).count(None) for record in parsed
    ]
    expected = [
        [None if value != value else value for value in row]
        for row in source.fetchall()
    ]
    assert sorted(repr(list(record.values())) for record in parsed) == sorted(
        map(repr, expected)
    )
