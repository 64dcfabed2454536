"""Streaming jobs: running averages across restarts, and multi-batch runs equal to batch results."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from nimbus.sources.topics import TOPIC_SCHEMA, read_topic
from nimbus.streaming import landing, windows

SQL_DIR = Path(__file__).resolve().parents[1] / "nimbus" / "plans" / "sql"


def write_batch_file(spark, folder: str, name: str, rows):
    """One topic file of made-up readings (device, temp) per micro-batch."""
    recs = [
        (None, None if t is None and d is None else f"1700000000.5,{d},{'' if t is None else t},,".encode(), "weather", 0, o, None, 0)
        for o, (d, t) in rows
    ]
    df = spark.createDataFrame(recs, TOPIC_SCHEMA).withColumn("timestamp", F.timestamp_seconds(F.lit(1_700_000_000)))
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")
    time.sleep(1.1)  # distinct modification times keep the files in order


def split_topic(spark, tables_dir: str, folder: str, parts: int = 3) -> None:
    """Write the topic as several files in broker-time order, as a consumer would read it."""
    topic = read_topic(spark, f"{tables_dir}/weather_messages.parquet")
    micros = topic.withColumn("us", F.unix_micros("timestamp"))
    cuts = micros.approxQuantile("us", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *cuts, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("us") > F.lit(int(edges[i])))
        if edges[i + 1] is not None:
            cond = cond & (F.col("us") <= F.lit(int(edges[i + 1])))
        micros.where(cond).drop("us").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
        time.sleep(1.1)


STREAM_JOBS = {
    "raw_topic_landing": landing.raw_topic_landing,
    "stream_clean_readings": landing.stream_clean_readings,
    "stream_dedupe_messages": landing.stream_dedupe_messages,
    "stream_late_data_split": windows.stream_late_data_split,
    "stream_profile_alerts": windows.stream_profile_alerts,
    "stream_tumbling_window_averages": windows.stream_tumbling_window_averages,
    "stream_sliding_window_averages": windows.stream_sliding_window_averages,
    "stream_device_sessions": windows.stream_device_sessions,
    "stream_hourly_rollup_upsert": windows.stream_hourly_rollup_upsert,
}


@pytest.fixture(scope="module")
def split_source(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("split") / "topic")
    split_topic(spark, sf0001, folder)
    return folder


def split_by_time(spark, path: str, column: str, folder: str, parts: int = 3) -> None:
    df = spark.read.parquet(path).withColumn("_us", F.unix_micros(column))
    cuts = df.approxQuantile("_us", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *cuts, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_us") > F.lit(int(edges[i])))
        if edges[i + 1] is not None:
            cond = cond & (F.col("_us") <= F.lit(int(edges[i + 1])))
        df.where(cond).drop("_us").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
        time.sleep(1.1)


@pytest.mark.parametrize("name", ["stream_hourly_rollup_upsert", "stream_device_sessions"])
def test_replayed_batch_leaves_upsert_table_unchanged(spark, split_source, sf0001, scratch, name):
    job = STREAM_JOBS[name]
    work = f"{scratch}/job"
    src = f"{split_source}/*"
    before = sorted(map(tuple, job(spark, sf0001, source=src, work_dir=work, max_files_per_trigger=1).collect()), key=str)
    commits = Path(work) / "_checkpoint" / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)
    after = sorted(map(tuple, job(spark, sf0001, source=src, work_dir=work, max_files_per_trigger=1).collect()), key=str)
    assert after == before


def test_tumbling_windows_are_emitted_once_when_final(spark, split_source, sf0001, scratch):
    work = f"{scratch}/job"
    final = windows.stream_tumbling_window_averages(
        spark, sf0001, source=f"{split_source}/*", work_dir=work, max_files_per_trigger=1
    )
    emitted = windows.closed_windows(spark, work)
    key = ["device", "window_start"]
    assert emitted.count() == emitted.select(*key).distinct().count() > 0
    # Every emitted window carries its final values.
    assert emitted.exceptAll(final.join(emitted.select(*key), key, "left_semi")).count() == 0
    newest = spark.read.parquet(f"{sf0001}/weather_messages.parquet").agg(F.unix_micros(F.max("timestamp"))).first()[0]
    assert emitted.where(F.unix_micros("window_end") > F.lit(newest - 600_000_000)).count() == 0
    # With batches in broker-time order, every window that ended L before the newest
    # broker time has been emitted.
    still_open = final.join(emitted.select(*key), key, "left_anti")
    assert still_open.where(F.unix_micros("window_end") <= F.lit(newest - 600_000_000)).count() == 0


def test_hourly_parts_give_the_same_rollup(spark, split_source, sf0001, scratch):
    kw = dict(source=f"{split_source}/*", max_files_per_trigger=1)
    daily = windows.stream_hourly_rollup_upsert(spark, sf0001, work_dir=f"{scratch}/d", **kw)
    hourly = windows.stream_hourly_rollup_upsert(spark, sf0001, work_dir=f"{scratch}/h", part_seconds=3600, **kw)
    assert daily.exceptAll(hourly).count() == 0 and hourly.exceptAll(daily).count() == 0
