"""Averages on request: readings are stored as they are, and averaged when an analysis asks for them.

This suits devices that are rarely looked at, whose running averages would be updated for nothing.
Readings are stored by hash buckets of the device, so that an answer reads only the buckets asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from nimbus.functions.payload import MEASURES
from nimbus.functions.timecols import MICROS_PER_DAY
from nimbus.operators.readings import parse_messages
from nimbus.sources.snapshots import BatchFolders
from nimbus.streaming.common import each_row_once, held, run, stream_paths

BUCKETS = 64
REQUEST_SCHEMA = "device string, days int"
ANSWER_SCHEMA = StructType(
    [StructField("device", StringType()), StructField("days", IntegerType()), StructField("readings", LongType())]
    + [StructField(m, DoubleType()) for m in MEASURES]
)


def _bucket(device: Column) -> Column:
    return F.pmod(F.xxhash64(device), F.lit(BUCKETS)).cast("int")


def store_readings(records: DataFrame, path: str) -> None:
    """Store all readings of a topic, repeated records included, without averaging anything."""
    readings = parse_messages(records, extra=("timestamp",)).withColumn("bucket", _bucket(F.col("device")))
    # Rebalancing gives each bucket few files, and splits that of a device with much of the data.
    readings.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)


def answers(requests: DataFrame, readings: DataFrame, end_micros: int | None) -> DataFrame:
    """Count and means of each request's device over its last ``days`` before the end.

    Readings are first added up per device and age in whole days, so that many requests for one
    device don't multiply its readings.
    """
    buckets = [r[0] for r in requests.select(_bucket(F.col("device"))).distinct().collect()]  # at most BUCKETS
    passed = F.lit(end_micros).cast("bigint") - F.unix_micros("event_time")
    by_age = (
        readings.where(F.col("bucket").isin(buckets) & (passed >= 0))
        .groupBy("device", F.floor(passed / MICROS_PER_DAY).alias("age"))
        .agg(
            F.count("*").alias("readings"),
            *[F.sum(F.col(m).cast("double")).alias(f"s_{m}") for m in MEASURES],
            *[F.count(m).alias(f"n_{m}") for m in MEASURES],
        )
    )
    asked = requests.select(F.col("device").alias("asked"), "days")
    return (
        asked.join(by_age, (F.col("asked") == F.col("device")) & (F.col("age") < F.col("days")), "left")
        .groupBy(F.col("asked").alias("device"), "days")
        .agg(F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"), *[F.try_divide(F.sum(f"s_{m}"), F.sum(f"n_{m}")).alias(m) for m in MEASURES])
    )


def answer_requests(
    spark: SparkSession,
    readings_path: str,
    requests_path: str,
    work_dir: str | None = None,
    trigger_seconds: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer a stream of requests (``device``, ``days``) from stored readings; returns all answers so far.

    The end is the newest broker time stored when the job starts. Each request is answered once, however
    often it arrives and whether or not the job was stopped in between.
    """
    paths = stream_paths(spark, "answer_requests", work_dir)
    table = BatchFolders(spark, paths.table("answers"), ANSWER_SCHEMA)
    readings = spark.read.parquet(readings_path)
    end = readings.agg(F.unix_micros(F.max("timestamp"))).first()[0]
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    requests = spark.readStream.schema(REQUEST_SCHEMA).options(**options).parquet(requests_path)
    answer = held(lambda batch, batch_id: table.write(answers(batch, readings, end), batch_id))
    run(each_row_once(requests, ["device", "days"]).writeStream.foreachBatch(answer), paths, trigger_seconds)
    return table.read().select(*ANSWER_SCHEMA.names)
