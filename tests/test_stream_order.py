"""Streams give the same result in whatever order records are read, and from any path that Spark can read."""

from __future__ import annotations

import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from nimbus.functions.payload import encode_line, epoch_seconds_timestamp, finite_number
from nimbus.streaming.attribution_refresh import incremental_attribution_refresh
from nimbus.streaming.common import running_query_name
from tests.test_streams import STREAM_JOBS

SQL_DIR = Path(__file__).resolve().parents[1] / "nimbus" / "plans" / "sql"


def write_in_turn(spark, path: str, part, folder: str) -> str:
    """The table's rows as three files, by ``part``, in the order in which a stream takes them up."""
    table = spark.read.parquet(path)
    for i in range(3):
        table.where(F.pmod(part, F.lit(3)) == i).coalesce(1).write.parquet(f"{folder}/part{i}")
        time.sleep(1.1)  # distinct modification times keep the files in order
    return f"{folder}/*"


@pytest.fixture(scope="module")
def by_partition(spark, sf0001, tmp_path_factory):
    """The topic as a consumer reads it: one topic partition after another, so broker time goes back."""
    folder = str(tmp_path_factory.mktemp("partitions"))
    return write_in_turn(spark, f"{sf0001}/weather_messages.parquet", F.col("partition"), folder)


@pytest.mark.parametrize("name", ["raw_topic_landing", "stream_clean_readings", "stream_profile_alerts"])
def test_timed_run_starts_before_there_is_a_result(spark, sf0001, scratch, name):
    assert STREAM_JOBS[name](spark, sf0001, work_dir=scratch, trigger_seconds=1).columns
    query = next(q for q in spark.streams.active if q.name == running_query_name(name, scratch))
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def test_purchase_line_that_changes_its_user(spark, sf0001, scratch):
    at = lambda hour: F.timestamp_seconds(F.lit(1_775_000_000 + 3600 * hour))
    message = spark.read.parquet(f"{sf0001}/crm_messages.parquet").where("size(product_ids) > 0").select("message_id", "product_ids").first()
    touches = spark.createDataFrame([(1, message[0], 7, "sent"), (2, message[0], 8, "sent")], "touch_id long, message_id long, user_id long, kind string")
    touches.select("*", at(0).alias("touched_at"), at(0).alias("received_at")).coalesce(1).write.parquet(f"{scratch}/t/part0")
    schema = spark.read.parquet(f"{sf0001}/purchases.parquet").schema
    # Made-up versions of three order lines, (line, user, hour of the version). Later files hold other versions.
    for i, versions in enumerate([[(1, 7, 2), (2, 7, 2), (3, 7, 5)], [(1, 8, 3), (2, None, 3), (3, 8, 4)], [(4, 7, 2)]]):
        rows = spark.createDataFrame(versions, "purchase_id long, user_id long, hour int").select(
            "*", F.lit(1).alias("order_id"), F.lit(message[1][0]).alias("product_id"), F.lit(1).alias("quantity"), F.lit(5).alias("amount"),
            F.lit("paid").alias("status"), at(1).alias("purchased_at"), F.timestamp_seconds(F.lit(1_775_000_000) + 3600 * F.col("hour")).alias("updated_at"),
        )
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).coalesce(1).write.parquet(f"{scratch}/p/part{i}")
        time.sleep(1.1)
    result = incremental_attribution_refresh(
        spark, sf0001, touches_source=f"{scratch}/t/*", purchases_source=f"{scratch}/p/*", work_dir=f"{scratch}/job", max_files_per_trigger=1
    )
    assert {(r["purchase_id"], r["user_id"]) for r in result.collect()} == {(1, 8), (3, 7), (4, 7)}


def test_hostile_numbers_are_parsed_quickly(spark):
    texts = ["9" * 100_000 + "x", "1e-20000000", "1e20000000", "0.0000004", "-1.5", "1700000000.1234567"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    began = time.time()
    found = rows.select("i", finite_number(F.col("t")).alias("n"), F.unix_micros(epoch_seconds_timestamp(F.col("t"))).alias("us")).orderBy("i").collect()
    assert time.time() - began < 5
    assert [r["us"] for r in found] == [None, 0, None, 0, -1_500_000, 1_700_000_000_123_457]
    assert [r["n"] is None for r in found] == [True, False, True, False, False, False]


def test_device_name_with_the_separator_is_rejected(spark):
    row = spark.range(1).select(encode_line(F.timestamp_seconds(F.lit(1)), F.lit("a,b"), [F.lit(1.0)] * 3))
    with pytest.raises(Exception, match="field separator"):
        row.collect()
