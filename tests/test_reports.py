"""Jobs without an expected-result SQL file: estimates within their error bounds, laws and properties."""

from __future__ import annotations

import json
import math
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from nimbus.plans import attribution, history, tables, telemetry


@pytest.fixture(scope="module")
def readings(spark, sf001):
    rows = telemetry.parse_messages(spark, sf001).join(
        telemetry.topic(spark, sf001).select("partition", "offset", "timestamp").dropDuplicates(["partition", "offset"]),
        ["partition", "offset"],
    )
    return rows.select("device", "temp", F.unix_micros("timestamp").alias("ts")).collect()


def test_distinct_devices_hourly_within_error(spark, sf001, readings):
    exact = defaultdict(set)
    for r in readings:
        if r.device is not None:
            exact[r.ts // 3_600_000_000].add(r.device)
    got = telemetry.approx_distinct_devices_hourly(spark, sf001).select(
        (F.unix_micros("hour") / 3_600_000_000).cast("long").alias("h"), "devices"
    ).collect()
    assert got
    for r in got:
        n = len(exact.get(r.h, ()))
        assert abs(r.devices - n) <= 0.05 * n + 1


def test_measure_quantiles_within_rank_error(spark, sf001):
    values = defaultdict(list)
    for r in telemetry.parse_messages(spark, sf001).select("device", "temp").collect():
        if r.device is not None and r.temp is not None:
            values[r.device].append(r.temp)
    for r in telemetry.approx_measure_quantiles(spark, sf001).collect():
        xs = sorted(values[r.device])
        assert r.n == len(xs)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, "estimate must be one of the values"
            assert min(abs(k - target) for k in ranks) <= 0.01 * len(xs) + 1


def test_reach_within_error(spark, sf001):
    touches = spark.read.parquet(f"{sf001}/crm_touches.parquet").collect()
    exact = defaultdict(set)
    for t in touches:
        exact[t.message_id].add(t.user_id)
    for r in attribution.approx_reach_per_message(spark, sf001).collect():
        n = len(exact[r.message_id])
        assert abs(r.reach - n) <= 0.05 * n + 1


def test_name_variants_by_brute_force(spark, sf001, readings):
    forms = defaultdict(set)
    counts = Counter()
    for r in telemetry.parse_messages(spark, sf001).select("device").collect():
        if r.device is not None:
            key = r.device.strip().lower()
            forms[key].add(r.device)
            counts[key] += 1
    want = {k: (sorted(v), counts[k]) for k, v in forms.items() if len(v) >= 2}
    got = {r.normal_name: (r.spellings, r.records) for r in telemetry.device_name_variants(spark, sf001).collect()}
    assert got == want


def test_encoded_messages_parse_back(spark, sf001):
    from nimbus.operators.readings import parse_messages

    encoded = telemetry.encode_messages(spark, sf001)
    assert encoded.where(~F.col("value").cast("string").startswith('{"str": "')).count() == 0
    back = parse_messages(encoded.withColumn("timestamp", F.current_timestamp()))
    orig = telemetry.parse_messages(spark, sf001).where(F.col("device").isNotNull() & F.col("event_time").isNotNull())
    cols = ["partition", "offset", "device", "temp", "humd", "pres", "event_time"]
    assert back.select(*cols).exceptAll(orig.select(*cols)).count() == 0
    assert orig.select(*cols).exceptAll(back.select(*cols)).count() == 0


def test_row_ids_depend_only_on_run_batch_device(spark, sf001):
    ids = history.assign_row_ids(spark, sf001, "run-a").join(
        spark.read.parquet(f"{sf001}/weather_history.parquet"), "uuid"
    ).collect()
    by_key = defaultdict(set)
    for r in ids:
        if r.batch_id is None:
            assert r.row_id is None
        else:
            by_key[(r.batch_id, r.device)].add(r.row_id)
    assert all(len(v) == 1 for v in by_key.values())
    assert len({next(iter(v)) for v in by_key.values()}) == len(by_key)
    assert all(uuid.UUID(next(iter(v))).version == 5 for v in by_key.values())
    other = {r.row_id for r in history.assign_row_ids(spark, sf001, "run-b").collect() if r.row_id}
    assert not other & {next(iter(v)) for v in by_key.values()}


def test_topic_publish_returns_the_payloads(spark, sf001, scratch):
    target = f"{scratch}/topic"
    first = [r.value for r in telemetry.topic_publish(spark, sf001, target=target).collect()]
    want = [
        None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        for r in telemetry.topic(spark, sf001).dropDuplicates(["topic", "partition", "offset"]).collect()
    ]
    assert Counter(first) == Counter(want)
    second = telemetry.topic_publish(spark, sf001, target=target)
    assert second.count() == 2 * len(want)
    offsets = spark.read.parquet(target).groupBy("partition", "offset").count()
    assert offsets.where("count > 1").count() == 0


def test_table_insert_generates_distinct_ids(spark, sf001):
    out = tables.table_insert(spark, sf001)
    people = spark.read.parquet(f"{sf001}/people.parquet")
    assert out.count() == people.count() == out.select("id").distinct().count()
    assert Counter((r.name, r.age) for r in out.collect()) == Counter((r.name, r.age) for r in people.collect())


def test_device_clusters_assign_every_device(spark, sf001):
    out = telemetry.device_clusters(spark, sf001, k=3).collect()
    assert {r.cluster for r in out} <= {0, 1, 2}
    assert len({r.device for r in out}) == len(out)


def test_command_line_runner_writes_result(spark, sf0001, scratch):
    from nimbus.run import find_job, main

    assert find_job("batch_device_averages") is telemetry.batch_device_averages
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    main(["profile_completeness_report", sf0001, "--output", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() == telemetry.profile_completeness_report(spark, sf0001).count()
