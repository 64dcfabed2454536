"""Parsing, encoding and classification of topic payloads."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from nimbus.functions import payload
from nimbus.operators.readings import parse_messages, with_reject_reason
from nimbus.sources.topics import TOPIC_SCHEMA

# Awkward messages for the parser; the readings are made up for the test.
EDGE_CASES = [
    '{"str": "1700000000.25,boston,50.5,70.25,1010.5"}',
    "1700000000.75,denver,40.5,0,1000.25",
    '{"str": "1700000001.25,losang,-1e1,100,1015.0"}',
    '{"str": "1700000001.75,boston,oops,,1020.5"}',
    '{"str": "1700000002.25,denver,41.5"}',
    '{"str": "1700000002.75,losang,60.0,50.0,1005.0,extra"}',
    "garbage",
    None,
]
EDGE_DEFAULT = [
    ("boston", 50.5, 70.25, 1010.5),
    ("denver", 40.5, 0.0, 1000.25),
    ("losang", -10.0, 100.0, 1015.0),
    ("boston", None, None, 1020.5),
    ("denver", 41.5, None, None),
    ("losang", 60.0, 50.0, 1005.0),
    (None, None, None, None),
    (None, None, None, None),
]
EDGE_UNWRAP_OFF = [
    ("boston", 50.5, 70.25, None),
    ("denver", 40.5, 0.0, 1000.25),
    ("losang", -10.0, 100.0, None),
    ("boston", None, None, None),
    ("denver", None, None, None),
    ("losang", 60.0, 50.0, 1005.0),
    (None, None, None, None),
    (None, None, None, None),
]


def records(spark, values):
    rows = [
        (None, None if v is None else (v.encode("utf-8") if isinstance(v, str) else v), "weather", 0, i, None, 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA).withColumn("timestamp", F.timestamp_seconds(F.lit(1_700_000_100)))


def parsed(spark, values, **kw):
    out = parse_messages(records(spark, values), **kw).orderBy("offset").collect()
    return [(r.device, r.temp, r.humd, r.pres) for r in out]


def test_edge_cases(spark):
    assert parsed(spark, EDGE_CASES) == EDGE_DEFAULT


def test_edge_cases_without_unwrapping(spark):
    assert parsed(spark, EDGE_CASES, unwrap=False) == EDGE_UNWRAP_OFF


def test_averages_over_edge_cases(spark):
    avgs = {
        r.device: (r.temp, r.humd, r.pres)
        for r in parse_messages(records(spark, EDGE_CASES)).groupBy("device").agg(*[F.avg(m).alias(m) for m in payload.MEASURES]).collect()
    }
    assert avgs["boston"] == (50.5, 70.25, 1015.5)
    assert avgs["denver"] == (41.0, 0.0, 1000.25)
    assert avgs["losang"] == (25.0, 75.0, 1010.0)
    assert avgs[None] == (None, None, None)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12.5", 12.5),
        (" 12.5 ", 12.5),
        ("\t-3", -3.0),
        ("+.5", 0.5),
        ("5.", 5.0),
        ("1e2", 100.0),
        ("1E-2", float.fromhex("0x1.47ae14p-7")),
        ("", None),
        ("err", None),
        ("N/A", None),
        ("--", None),
        ("NaN", None),
        ("inf", None),
        ("Infinity", None),
        ("1e400", None),
        ("1e39", None),
        ("12.5.1", None),
        ("1.5f", None),
        ("0x10", None),
        ("1_0", None),
    ],
)
def test_strict_numbers(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(payload.finite_number(F.col("t")).alias("v")).first().v
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, rel=1e-7)


def test_measures_round_to_32_bit_floats(spark):
    got = parsed(spark, ["1,d,51.3,16777217,0.1"])[0]
    assert got[1] == 51.29999923706055
    assert got[2] == 16777216.0


def test_event_time_rounds_half_up_to_microseconds(spark):
    rows = parse_messages(
        records(spark, ["1700000000.1234565,d,1,2,3", "1700000000.1234564,d,1,2,3", "1.7e9,d,1,2,3", "soon,d,1,2,3"])
    ).orderBy("offset")
    micros = [r.m for r in rows.select(F.unix_micros("event_time").alias("m")).collect()]
    assert micros == [1_700_000_000_123_457, 1_700_000_000_123_456, 1_700_000_000_000_000, None]


def test_envelope_variants(spark):
    got = parsed(
        spark,
        [
            '{"str":"1,a,1,2,3"}',
            '  {"str": "1,b,1,2,3"}',
            '{"str": null}',
            '{"str": 5}',
            '{"str": "1,c,1,2,3"',
            '{"str": "1,\\u00e9t\\u00e9,1,2,3"}',
        ],
    )
    # Not an envelope: the whole text is the line, and it has no field 1 or splits as CSV.
    assert [g[0] for g in got] == ["a", "b", None, None, "c", "été"]


def test_invalid_utf8_gives_null_everywhere(spark):
    # Deliberately broken bytes, made up for the test.
    out = parse_messages(records(spark, [b"\xff\xfe1,dev,1,2,3"])).first()
    assert (out.device, out.temp, out.event_time) == (None, None, None)


def test_device_kept_exactly(spark):
    got = parsed(spark, ["1, Dev-1 ,1,2,3", "1,DEV-1,1,2,3", "1,дев,1,2,3"])
    assert [g[0] for g in got] == [" Dev-1 ", "DEV-1", "дев"]


def test_encode_then_parse_returns_the_reading(spark):
    # Made-up readings, including NULL measures and a device with quote and backslash.
    src = spark.createDataFrame(
        [
            ("d1", 1_700_000_000_123_456, 51.3, 0.0, 1019.9),
            ('q"b\\s', 1_700_000_001_000_000, None, 100.0, None),
            ("d3", -5_000_000, -1e-5, 3.4e38, 1e-30),
        ],
        "device string, us long, temp float, humd float, pres float",
    ).withColumn("event_time", F.timestamp_micros("us"))
    line = payload.encode_line(F.col("event_time"), F.col("device"), [F.col(m) for m in payload.MEASURES])
    enc = src.select("device", "us", "temp", "humd", "pres", F.encode(payload.envelope_json(line), "UTF-8").alias("value"))
    text = [r.value.decode() for r in enc.orderBy("us").collect()]
    assert text[0].startswith('{"str": "-5.000000,d3,')
    back = payload.with_reading_fields(enc.drop("device", "temp", "humd", "pres"))
    got = sorted((r.device, r.temp, r.humd, r.pres, r.us) for r in back.select(
        "device", "temp", "humd", "pres", F.unix_micros("event_time").alias("us")).collect())
    want = sorted((r.device, r.temp, r.humd, r.pres, r.us) for r in src.collect())
    assert got == want


def test_reject_reasons_in_order(spark):
    # Made-up records, one per failure (the second is deliberately invalid UTF-8).
    values = [None, b"\xc3\x28", '{"str": "1,a,1"}', "1,  ,1,2,3", "x,a,1,2,3", "1,a,1,bad,3", "1,a,1,2,3,extra"]
    out = with_reject_reason(records(spark, values)).orderBy("offset").select("reason").collect()
    assert [r.reason for r in out] == [
        "null_value",
        "bad_encoding",
        "too_few_fields",
        "empty_device",
        "bad_time",
        "bad_measure",
        None,
    ]


def test_payload_formats(spark):
    # Made-up payloads of every format; the last is deliberately invalid UTF-8.
    values = ['{"str": "1,a,1,2,3"}', '{"x": 1}', "123", "1,a,1,2,3", "junk", None, b"\xff"]
    df = payload.with_reading_fields(records(spark, values), keep_fields=True)
    got = [r.f for r in df.orderBy("offset").select(payload.payload_format(F.col("value"), F.col("_text")).alias("f")).collect()]
    assert got == ["envelope", "other_json", "other_json", "bare", "broken", "null", "broken"]
