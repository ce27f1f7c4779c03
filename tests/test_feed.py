"""Test feed parsing against Python's JSON parser. All payloads, valid or corrupt, are synthetic."""

import json
import re
from collections import defaultdict
from datetime import date, datetime

import pytest

from regulars.plans import upkeep
from regulars.sources.schemas import BOOKINGS
from regulars.streaming import jobs as streams
from tests.compare import assert_same_rows, run_query
from tests.samples import write_tables

INTEGER_FIELDS = ("customer_id", "merchant_id", "city_id")
AMOUNT_FIELDS = ("gross_value", "promo_value", "fx_per_usd")
VALID_PAYLOAD = '{"booking_code":"a","booked_on":"2024-02-29"}'


def with_member(text: str) -> str:
    return f"{VALID_PAYLOAD[:-1]},{text}}}"


PAYLOADS_BY_OUTCOME = {
    "malformed": [
        *(
            None,
            "",
            " ",
            "null",
            "17",
            '"a"',
            VALID_PAYLOAD[:-1],
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD.replace('"', "'"),
        ),
        *(
            VALID_PAYLOAD + suffix
            for suffix in (
                " x",
                "]",
                "}",
                ",",
                ",1",
                ",1]",
                VALID_PAYLOAD,
                f",{VALID_PAYLOAD}",
            )
        ),
        *map(
            with_member,
            ("", '"x":NaN', '"x":01', '"x":"a\tb"', '"x":+1', '"x":1 /* note */'),
        ),
    ],
    "no_code": [
        "{}",
        '{"booking_code":null}',
        '{"booking_code":""}',
        f'{{"app":{VALID_PAYLOAD}}}',
    ],
    "bad_date": [
        VALID_PAYLOAD.replace('"2024-02-29"', value)
        for value in (
            "null",
            "20240229",
            '"2023-02-29"',
            '"2024-3-4"',
            '" 2024-02-29"',
            '""',
        )
    ],
    "bad_number": [
        *(
            with_member(f'"city_id":{x}')
            for x in ('"1"', "1.0", "1e2", 2**63, "true", "[1]")
        ),
        *(with_member(f'"promo_value":{x}') for x in ('"1.5"', '"NaN"', "false", "{}")),
    ],
    "accepted": [
        f"\n {VALID_PAYLOAD}\t\r\n",
        VALID_PAYLOAD.replace("29", "29T23:59:59-11:00"),
        json.dumps(
            json.loads(VALID_PAYLOAD)
            | {"city_name": ' N\xf6r"\n', "app": {"state": "idle"}}
        ),
        *(with_member(f'"city_id":{x}') for x in ("null", 2**63 - 1, -(2**63))),
        *(
            with_member(f'"promo_value":{x}')
            for x in (7, "1E-3", 10**45, "0." + "3" * 45)
        ),
        with_member('"STATE":"x","note":"' + "long " * 5000 + '"'),
    ],
}


def parse_json_object(payload: str | None) -> dict | None:
    try:
        value = json.loads(payload or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def expected_row(payload: str | None) -> tuple:
    """Return the expected outcome and the ten booking column values for a payload."""
    nulls = (None,) * len(BOOKINGS)
    if (fields := parse_json_object(payload)) is None:
        return "malformed", *nulls
    fields = {name: value for name, value in fields.items() if value is not None}
    if not fields.get("booking_code"):
        return "no_code", *nulls
    try:
        fields["booked_on"] = date.fromisoformat(
            re.match(r"\d{4}-..-..", fields["booked_on"])[0]
        )
    except (KeyError, TypeError, ValueError):
        return "bad_date", *nulls
    for name, value in fields.items():
        if name in INTEGER_FIELDS and not (
            type(value) is int and -(2**63) <= value < 2**63
        ):
            return "bad_number", *nulls
        if name in AMOUNT_FIELDS:
            if type(value) not in (int, float):
                return "bad_number", *nulls
            fields[name] = float(value)
    return "accepted", *map(fields.get, BOOKINGS.names)


def test_ingest_classifies_each_error_type_and_is_idempotent(spark, tmp_path):
    cases = [
        (outcome, payload)
        for outcome, payloads in PAYLOADS_BY_OUTCOME.items()
        for payload in payloads
    ]
    feed = [(n, datetime(2024, 3, 1), payload) for n, (_, payload) in enumerate(cases)]
    for messages in (feed[::2], feed, feed):
        folder = write_tables(tmp_path / "in", booking_feed=messages)
        ingested_df = upkeep.booking_feed_ingest(spark, folder, tmp_path / "out")
    assert [row.outcome for row in sorted(ingested_df.collect())] == [
        outcome for outcome, _ in cases
    ]
    assert_same_rows(
        ingested_df, [(n, *expected_row(payload)) for n, _, payload in feed]
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "feed_quarantine"))
    assert_same_rows(
        quarantine_df["outcome", "payload"], [c for c in cases if c[0] != "accepted"]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_ingest_matches_reference_parser(spark, request, tables):
    folder = request.getfixturevalue(tables)
    messages = run_query(folder, "SELECT message_id, payload FROM booking_feed")
    expected = [
        (message_id, *expected_row(payload)) for message_id, payload in messages
    ]
    assert_same_rows(upkeep.booking_feed_ingest(spark, folder), expected)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_stream_dedup_keeps_latest_message_per_booking(
    spark, request, tables, tmp_path
):
    folder = request.getfixturevalue(tables)
    by_code, invalid_messages = defaultdict(list), []
    for message_id, received_at, payload in run_query(
        folder, "FROM booking_feed ORDER BY 2, 1"
    ):
        fields = parse_json_object(payload) or {}
        if fields.get("booking_code"):
            by_code[fields["booking_code"]].append(
                (message_id, received_at, fields.get("state"))
            )
        else:
            invalid_messages.append((message_id, payload))
    expected = [
        (code, *messages[-1], len(messages), messages[0][1])
        for code, messages in by_code.items()
    ]
    assert_same_rows(streams.stream_feed_dedup(spark, folder, tmp_path), expected)
    quarantine_df = spark.read.parquet(
        str(tmp_path / "stream_feed_dedup" / "quarantine")
    )
    assert_same_rows(quarantine_df["message_id", "payload"], invalid_messages)
