"""Fuzz the timestamp and JSON parsers with mutated input, using the standard library as a reference."""

import json
import random
import re
from datetime import UTC, datetime, timedelta

from pyspark.sql.types import ArrayType, StructType

from stagewarden.functions.times import parse_time_text
from stagewarden.sources.raw import to_json_type, parse_responses
from stagewarden.sources.schemas import RESPONSE_KINDS
from tests.support.landing import to_raw_responses, create_df
from tests.support.results import collect_sorted_tuples

TIMESTAMP_STRINGS = [
    "2024-02-29",
    "2026-05-31T23:59:59",
    "2026-10-01 08:30:00.1234567Z",
    "9999-12-31T20:00:00-03:30",
    "0001-01-01T10:00:00.5+10:00",
    "20260501T083000Z",
    "10000000000",
    "253402300799999",
]
ISO_TIMESTAMP_PATTERN = (
    r"\d{8}T\d{6}Z|\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?"
)


def mutate_text(rng, text, alphabet):
    """Insert, delete or replace up to two characters."""
    for _ in range(rng.randrange(3)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


def parse_timestamp(text):
    try:
        if re.fullmatch(r"\d+", text):
            unit = timedelta(milliseconds=1 if int(text) > 10**10 else 1000)
            return datetime(1970, 1, 1) + int(text) * unit
        if re.fullmatch(ISO_TIMESTAMP_PATTERN, text):
            timestamp = datetime.fromisoformat(text)
            return (
                timestamp.astimezone(UTC).replace(tzinfo=None)
                if timestamp.tzinfo
                else timestamp
            )
    except (ValueError, OverflowError):
        pass
    return None


def matches_schema(value, data_type):
    if value is not None and isinstance(data_type, ArrayType):
        return isinstance(value, list) and all(
            matches_schema(entry, data_type.elementType) for entry in value
        )
    if value is not None and isinstance(data_type, StructType):
        return isinstance(value, dict) and all(
            matches_schema(value.get(f.name), f.dataType) for f in data_type
        )
    return True


def is_well_formed(body, schema):
    try:
        document = json.loads(body)
    except ValueError:
        return False
    return document is not None and matches_schema(document, schema)


def test_timestamp_parsing_matches_stdlib(spark):
    rng = random.Random(5)
    texts = {
        mutate_text(rng, rng.choice(TIMESTAMP_STRINGS), "0012345699-:+.TZ \n")
        for _ in range(60_000)
    }
    df = create_df(spark, "value string", [(text,) for text in texts])
    parsed = collect_sorted_tuples(
        df, "value", parse_time_text("value").alias("parsed")
    )
    assert [
        (text, timestamp)
        for text, timestamp in parsed
        if timestamp != parse_timestamp(text)
    ] == []


def test_json_validation_matches_stdlib(spark, hostile):
    rng = random.Random(5)
    schemas = {kind.name: to_json_type(kind.body) for kind in RESPONSE_KINDS}
    short_responses = [
        row for row in to_raw_responses(hostile) if len(row["body"]) < 900
    ]
    tokens = [*'{}[]":, \\0-.e', "null", "[]", "{}", '"",', "1,", "[],", "{},"]
    rows = [
        (200, r["kind"], mutate_text(rng, r["body"], tokens))
        for r in rng.choices(short_responses, k=20_000)
    ]
    parsed_df = parse_responses(
        create_df(spark, "http_status int, kind string, body string", rows)
    )
    verdicts = collect_sorted_tuples(parsed_df, "kind", "body", "verdict")
    assert len(verdicts) == len(rows)
    for kind, body, verdict in verdicts:
        assert (verdict == "accepted") == is_well_formed(body, schemas[kind]), body
