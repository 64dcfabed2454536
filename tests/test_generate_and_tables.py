"""Simulation from profiles, keyed tables, snapshot merges and history helpers."""

from __future__ import annotations

import math
import uuid

import pytest
from pyspark.sql import functions as F
from nimbus.operators import history as hist
from nimbus.operators.readings import clamp
from nimbus.sources.snapshots import KeyedSnapshot, hash_bucket

# Three sample device profiles: mean and stddev per measure.
PROFILES = [
    ("boston", "temp", 51.3, 17.7), ("boston", "humd", 77.4, 18.7), ("boston", "pres", 1019.9, 9.5),
    ("denver", "temp", 49.5, 19.3), ("denver", "humd", 33.0, 13.9), ("denver", "pres", 1012.0, 41.3),
    ("losang", "temp", 63.9, 11.7), ("losang", "humd", 62.8, 21.8), ("losang", "pres", 1015.9, 11.3),
]
SCHEMA = "device string, measure string, mean double, stddev double"


@pytest.fixture()
def profiles(spark):
    # A device with only two measures must be rejected.
    return spark.createDataFrame(PROFILES + [("halfdev", "temp", 1.0, 1.0), ("halfdev", "humd", 1.0, 1.0)], SCHEMA)


def test_clamp_passes_null_and_nan(spark):
    df = spark.createDataFrame([(-5.0,), (50.0,), (150.0,), (None,), (float("nan"),)], "humd double")
    got = [r.humd for r in clamp(df, {"humd": (0.0, 100.0)}).collect()]
    assert got[:4] == [0.0, 50.0, 100.0, None] and math.isnan(got[4])


def test_snapshot_merge_is_replay_safe(spark, scratch):
    schema = spark.createDataFrame([], "k string, n bigint").schema
    table = KeyedSnapshot(spark, f"{scratch}/t", schema, hash_bucket("k", buckets=4))

    def add(old, batch):
        return old.unionByName(batch).groupBy("k").agg(F.sum("n").alias("n"))

    b0 = spark.createDataFrame([("a", 1), ("b", 2), (None, 5)], "k string, n bigint")
    b1 = spark.createDataFrame([("a", 10), ("c", 3), (None, 1)], "k string, n bigint")
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is not None, r[0] or ""))

    table.merge(b0, 0, add)
    table.merge(b1, 1, add)
    once = rows(table.read())
    table.merge(b1, 1, add)  # the same batch again
    assert rows(table.read()) == once == [(None, 6), ("a", 11), ("b", 2), ("c", 3)]
    assert rows(table.read(before=1)) == [(None, 5), ("a", 1), ("b", 2)]
    assert table.next_version() == 2


def test_history_dedupe_and_latest(spark):
    def v1(micros: int) -> str:
        ticks = micros * 10 + 12_219_292_800 * 10_000_000
        return str(uuid.UUID(fields=(ticks & 0xFFFFFFFF, (ticks >> 32) & 0xFFFF, (ticks >> 48) | 0x1000, 0x80, 0, 1)))

    rows = [
        (v1(1_000), 1.0, 2.0, None, "a", 7),
        (v1(2_000), 1.0, 2.0, None, "a", 7),  # retry of batch 7, written later
        (v1(3_000), 1.5, 2.0, 3.0, "a", 8),
        (v1(500), 9.0, None, None, "a", None),
        ("not-a-uuid", 4.0, None, None, "b", None),
        (v1(100), 5.0, None, None, "b", None),
        (v1(50), 6.0, None, None, None, 1),
    ]
    df = spark.createDataFrame(rows, "uuid string, temp double, humd double, pres double, device string, batch_id bigint")
    kept = {r.uuid for r in hist.dedupe_retries(df).collect()}
    assert kept == {rows[i][0] for i in (0, 2, 3, 4, 5, 6)}
    latest = {r.device: r.uuid for r in hist.latest_per_device(df).collect()}
    assert latest == {"a": v1(3_000), "b": v1(100), None: v1(50)}


def test_table_create_describes_history_columns(spark, sf001):
    from nimbus.plans import tables

    got = [tuple(r) for r in tables.table_create(spark, sf001).collect()]
    assert got == [
        ("uuid", "string"), ("temp", "double"), ("humd", "double"), ("pres", "double"),
        ("device", "string"), ("batch_id", "bigint"),
    ]
