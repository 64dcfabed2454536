"""Ordered scans in chunks give the same as in one piece, and exact quantiles match sorted lists."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from nimbus.operators import sensor_faults as faults
from nimbus.operators.quantiles import exact_quantiles


def make_records(spark):
    """Made-up records: repeats, equal times with different values, zeros of both signs, long runs."""
    rnd, lines = random.Random(5), []
    for device in ("a", "b", "c"):
        at = 1_775_000_000
        for _ in range(400):
            at += rnd.choice([0, 1, 1, 1, 2, 900 if device == "a" else 1])
            lines.append(f"{at},{device},{rnd.choice(['1.5', '1.5', '1.5', '2', '0', '-0'])},{rnd.choice(['40', '', '41'])},1000")
    lines += rnd.sample(lines, 100)
    rnd.shuffle(lines)
    rows = spark.createDataFrame(list(enumerate(lines)), "offset long, line string")
    return rows.select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", F.timestamp_seconds(F.lit(1_775_900_000)).alias("timestamp"), F.encode("line", "UTF-8").alias("value")
    ), lines


def brute_runs(lines, least):
    found = set()
    for i, measure in enumerate(("temp", "humd", "pres"), 2):
        fields = [x.split(",") for x in lines]
        for device in {f[1] for f in fields}:
            values = sorted({(int(f[0]), float(f[i]) + 0.0) for f in fields if f[1] == device and f[i]})
            run = []
            for item in [*values, (0, None)]:
                if run and item[1] != run[-1][1]:
                    if len(run) >= least:
                        found.add((device, measure, run[0][0], run[-1][0], run[0][1], len(run)))
                    run = []
                run.append(item)
    return found


def test_runs_across_chunks(spark):
    records, lines = make_records(spark)
    for seconds in (1, 7, 1_000_000):
        runs = faults.stuck_runs(records, 4, seconds).collect()
        found = {(r["device"], r["measure"], int(r["run_start"].timestamp()), int(r["run_end"].timestamp()), r["value"], r["readings"]) for r in runs}
        assert len(runs) == len(found) and found == brute_runs(lines, 4)


def test_gaps_across_chunks(spark):
    records, lines = make_records(spark)
    moments = sorted({int(x.split(",")[0]) for x in lines if x.split(",")[1] == "a"})
    gaps = [b - a for a, b in zip(moments, moments[1:])]
    usual = sorted(gaps)[(len(gaps) + 1) // 2 - 1]
    expected = {(a, float(b - a)) for a, b in zip(moments, [*moments[1:], 1_775_900_000]) if b - a > 10 * usual}
    for seconds in (1, 7, 1_000_000):
        rows = faults.gap_alerts(records, 10, seconds).where("device = 'a'").collect()
        assert len(rows) == len(expected) and {(int(r["gap_start"].timestamp()), r["gap_seconds"]) for r in rows} == expected
        assert [r["gap_seconds"] for r in rows if r["gap_end"] is None] == [float(1_775_900_000 - moments[-1])]


def test_no_records(spark):
    records, _ = make_records(spark)
    assert faults.stuck_runs(records.limit(0)).count() == faults.gap_alerts(records.limit(0)).count() == 0


def test_exact_quantiles(spark):
    rnd = random.Random(2)
    groups = {"one": [7], "same": [3] * 50, "wide": [int(10 ** rnd.uniform(0, 14)) for _ in range(997)], "dense": [10**12 + rnd.randint(0, 500) for _ in range(700)], "low": [0, 0, 1]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v long")
    percents = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    found = {r["k"]: r for r in exact_quantiles(rows, ["k"], "v", percents).collect()}
    for k, values in groups.items():
        assert found[k]["n"] == len(values)
        for name, q in percents.items():
            assert found[k][name] == sorted(values)[-(-q * len(values) // 100) - 1]


def brute_shifts(lines, least):
    found = {}
    for i, measure in enumerate(("temp", "humd", "pres"), 2):
        fields = [x.split(",") for x in lines]
        for device in {f[1] for f in fields}:
            values = sorted({(int(f[0]), float(f[i]) + 0.0) for f in fields if f[1] == device and f[i]})
            mean = sum(v for _, v in values) / len(values)
            squares = sum((v - mean) ** 2 for _, v in values)
            splits = []
            for t in sorted({t for t, _ in values}) if squares else []:
                a, b = [v for s, v in values if s < t], [v for s, v in values if s >= t]
                if min(len(a), len(b)) >= least:
                    a_mean, b_mean = sum(a) / len(a), sum(b) / len(b)
                    splits.append((t, a_mean, b_mean, (len(a) * (a_mean - mean) ** 2 + len(b) * (b_mean - mean) ** 2) / squares))
            if splits:
                most = max(s[3] for s in splits)
                found[device, measure] = next(s for s in splits if s[3] >= most - 1e-9)
    return found


@pytest.mark.parametrize("task_values", [3_000, 250_000], ids=["cut_by_time", "in_one_piece"])
def test_level_shifts_across_chunks(spark, monkeypatch, task_values):
    monkeypatch.setattr(faults, "TASK_VALUES", task_values)
    records, lines = make_records(spark)
    expected = brute_shifts(lines, 10)
    for seconds in (7, 1_000_000):
        rows = faults.level_shifts(records, 10, seconds).collect()
        found = {(r["device"], r["measure"]): (int(r["shifted_at"].timestamp()), r["mean_before"], r["mean_after"], r["explained"]) for r in rows}
        assert len(rows) == len(found) and found.keys() == expected.keys()
        for key, shift in expected.items():
            assert found[key][0] == shift[0] and found[key][1:] == pytest.approx(shift[1:], rel=1e-9)


def shuffled_rows(plan) -> int:
    """Rows that the shuffles of a finished query wrote; reused ones count once."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_level_shifts_shuffle_values_of_small_devices_once(spark):
    records, lines = make_records(spark)
    shifts = faults.level_shifts(records, 10, 1)
    assert shifts.collect()
    assert shuffled_rows(shifts._jdf.queryExecution().executedPlan()) < 1.1 * 3 * len(lines)


def test_level_shifts_pass_over_odd_records(spark):
    records, lines = make_records(spark)
    # Made up for the test: no payload, no fields, no device, no time, no values.
    odd = spark.createDataFrame([(None,), ("",), ("1775000000",), ("soon,a,1,2,3",), (",a,1,2,3",), ("1775000000,a,,x,NaN",)], "line string")
    odd = odd.select(F.lit("t").alias("topic"), F.lit(1).alias("partition"), F.lit(1).cast("long").alias("offset"), F.timestamp_seconds(F.lit(0)).alias("timestamp"), F.encode("line", "UTF-8").alias("value"))
    found = {(r["device"], r["measure"]): int(r["shifted_at"].timestamp()) for r in faults.level_shifts(records.union(odd)).collect()}
    assert found == {key: shift[0] for key, shift in brute_shifts(lines, 10).items()}
    assert faults.level_shifts(odd).count() == faults.level_shifts(records.limit(0)).count() == 0


def test_level_shifts_use_more_tasks_for_more_records(spark, monkeypatch):
    records, lines = make_records(spark)
    monkeypatch.setattr(faults, "TASK_VALUES", 100, raising=False)
    assert faults.level_shifts(records).rdd.getNumPartitions() >= 3 * len(lines) / 100


def test_runs_use_more_tasks_for_more_records(spark, monkeypatch):
    records, lines = make_records(spark)
    monkeypatch.setattr(faults, "TASK_VALUES", 100, raising=False)
    assert faults.stuck_runs(records).rdd.getNumPartitions() >= 3 * len(lines) / 100
