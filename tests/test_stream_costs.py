"""What a micro-batch opens doesn't grow with the number of batches before it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nimbus.sources import topics
from nimbus.sources.snapshots import BatchFolders, KeyedSnapshot, hash_bucket
from nimbus.streaming import landing, windows

BATCHES = 50


@pytest.fixture()
def opened(monkeypatch):
    """The paths that the tables read, in order."""
    from pyspark.sql.readwriter import DataFrameReader

    paths: list[str] = []

    def noted(read):
        def noting(self, *locations, **options):
            for location in locations:
                paths.extend(location if isinstance(location, list) else [location])
            return read(self, *locations, **options)

        return noting

    for name in ("parquet", "json"):
        monkeypatch.setattr(DataFrameReader, name, noted(getattr(DataFrameReader, name)))
    return paths


def test_a_late_batch_opens_no_more_than_an_early_one(spark, scratch, opened):
    table = KeyedSnapshot(spark, f"{scratch}/keyed", spark.createDataFrame([], "k bigint, n bigint").schema, hash_bucket("k", buckets=4))
    log = BatchFolders(spark, f"{scratch}/rows", table.schema)
    counts = []
    for version in range(BATCHES):
        opened.clear()
        batch = spark.range(8, numPartitions=1).selectExpr("id as k", f"{version}L as n")
        table.merge(batch, version, lambda old, new: new)
        log.write(batch, version)
        log.read(batches=[version - 1])
        counts.append(len(opened))
    assert counts[-1] == counts[5]
    opened.clear()
    assert {tuple(r) for r in table.read().collect()} == {(k, BATCHES - 1) for k in range(8)}
    assert len(opened) <= 5, "one manifest and the current parts"
    assert log.read().count() == 8 * BATCHES


@pytest.fixture(scope="module")
def portions(spark, sf0001, tmp_path_factory):
    """The topic in twelve files, each with some records of the one before again."""
    folder = str(tmp_path_factory.mktemp("topic"))
    topic = topics.read_topic(spark, f"{sf0001}/weather_messages.parquet").dropDuplicates(topics.RECORD_KEY).persist()
    part = F.pmod(F.xxhash64(*topics.RECORD_KEY), F.lit(12))
    for i in range(12):
        topic.where(part.isin(i, (i + 1) % 12) if i % 3 == 0 else part == i).coalesce(1).write.mode("append").parquet(folder)
    return folder, topic


def test_streams_drop_repeats_without_reading_what_they_wrote(spark, portions, sf0001, scratch, opened):
    folder, topic = portions
    work = f"{scratch}/landing"
    landed = landing.raw_topic_landing(spark, sf0001, source=folder, work_dir=work, max_files_per_trigger=1)
    # What the job reads is the finished table that it returns.
    logs = [path for path in opened if path.endswith("/_log")]
    assert len(logs) == 1 and opened.index(logs[0]) == 0
    assert landed.count() == landed.select(*topics.RECORD_KEY).distinct().count() == topic.count()


def test_windows_close_when_the_topic_has_passed_them(spark, portions, sf0001, scratch):
    _, topic = portions
    topic.orderBy("timestamp").repartitionByRange(6, "timestamp").sortWithinPartitions("timestamp").write.parquet(f"{scratch}/in_order")
    work = f"{scratch}/windows"
    found = windows.stream_tumbling_window_averages(spark, sf0001, source=f"{scratch}/in_order", work_dir=work, max_files_per_trigger=1)
    closed = windows.closed_windows(spark, work)
    newest = topic.agg(F.max("timestamp")).first()[0]
    due = found.where(F.col("window_end") + F.expr("interval 600 seconds") <= F.lit(newest))
    assert closed.count() == due.count() > 0 and closed.exceptAll(due.select(*closed.columns)).isEmpty()


def test_closing_windows_reads_the_table_once(spark, portions, sf0001, scratch, monkeypatch):
    folder, _ = portions
    plans, write = [], BatchFolders.write

    def noting(self, df, batch_id):
        if self.path.endswith("/closed_windows"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(self, df, batch_id)

    monkeypatch.setattr(BatchFolders, "write", noting)
    windows.stream_tumbling_window_averages(spark, sf0001, source=folder, work_dir=f"{scratch}/windows", max_files_per_trigger=4)
    assert len(plans) >= 3
    assert all(plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan for plan in plans)


def test_publishing_reads_no_records(spark, scratch, monkeypatch):
    values = spark.createDataFrame([(str(i),) for i in range(10)], "value string").repartition(2)
    offsets = lambda: sorted(r["offset"] for r in topics.read_topic(spark, f"{scratch}/topic").select("partition", "offset").where("partition = 0").collect())
    topics.publish(spark, values, f"{scratch}/topic", "t")
    with monkeypatch.context() as patch:
        patch.setattr(topics, "read_topic", None)
        topics.publish(spark, values, f"{scratch}/topic", "t")
        topics.publish(spark, values.limit(0), f"{scratch}/topic", "t")
        topics.publish(spark, values, f"{scratch}/topic", "t")
    assert len(offsets()) == len(set(offsets()))

    def broken(*_):
        raise RuntimeError("interrupted")

    with monkeypatch.context() as patch:
        patch.setattr(topics, "Observation", broken)
        with pytest.raises(RuntimeError):
            topics.publish(spark, values, f"{scratch}/topic", "t")
    topics.publish(spark, values, f"{scratch}/topic", "t")
    found = topics.read_topic(spark, f"{scratch}/topic")
    assert found.count() == found.select(*topics.RECORD_KEY).distinct().count() == 40
