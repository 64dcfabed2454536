"""Landing streams: raw topic records, clean readings, deduplicated payloads and touches.

Each micro-batch is written as one committed folder (``BatchFolders``), so a restart
neither loses nor repeats rows. Repeated records are dropped by the keys in the stream's
state, in whatever order records are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from nimbus.functions.payload import MEASURES, with_reading_fields
from nimbus.functions.timecols import utc_date
from nimbus.sources.snapshots import BatchFolders, KeyedSnapshot
from nimbus.operators.readings import READING_COLUMNS, with_reject_reason
from nimbus.session import load_table
from nimbus.sources.topics import RECORD_KEY, stream_location
from nimbus.streaming.common import Topic, each_row_once, run, stream_paths, topic_stream

RAW_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("broker_time", TimestampType()),
        StructField("value_text", StringType()),
        StructField("broker_date", DateType()),
    ]
)


def raw_topic_landing(
    spark: SparkSession,
    tables_dir: str,
    source: str | Topic | None = None,
    work_dir: str | None = None,
    trigger_seconds: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land each topic record once, as text, in a raw table divided by broker date."""
    paths = stream_paths(spark, "raw_topic_landing", work_dir)
    raw = BatchFolders(spark, paths.table("raw_weather"), RAW_SCHEMA, partition_cols=("broker_date",))

    def land(records: DataFrame, batch_id: int) -> None:
        landed = records.select(
            *RECORD_KEY,
            F.col("timestamp").alias("broker_time"),
            F.col("value").cast("string").alias("value_text"),
            utc_date(F.col("timestamp")).alias("broker_date"),
        )
        raw.write(landed, batch_id)

    records = topic_stream(spark, tables_dir, source, max_files_per_trigger)
    run(each_row_once(records, RECORD_KEY).writeStream.foreachBatch(land), paths, trigger_seconds)
    return raw.read().select(*RAW_SCHEMA.names)


KEPT_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("value", BinaryType()),
        StructField("section", LongType()),
    ]
)

CHECKED_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("broker_time", TimestampType()),
        StructField("device", StringType()),
        *[StructField(m, FloatType()) for m in MEASURES],
        StructField("event_time", TimestampType()),
        StructField("reason", StringType()),
        StructField("value", StringType()),
        StructField("outcome", StringType()),
    ]
)

CLEAN_COLUMNS = ["partition", "offset", "broker_time", "device", "temp", "humd", "pres", "event_time"]


def stream_clean_readings(
    spark: SparkSession,
    tables_dir: str,
    source: str | Topic | None = None,
    work_dir: str | None = None,
    trigger_seconds: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parse the topic continuously into clean readings and a quarantine with reasons.

    One table divided by ``outcome`` (clean or quarantine) holds both, so every record is
    parsed and written once. Returns the clean readings.
    """
    paths = stream_paths(spark, "stream_clean_readings", work_dir)
    checked = checked_readings(spark, paths.root)

    def check(records: DataFrame, batch_id: int) -> None:
        rows = with_reject_reason(records, extra=("timestamp",)).select(
            "partition",
            "offset",
            F.col("timestamp").alias("broker_time"),
            *READING_COLUMNS[2:],
            "reason",
            F.col("text").alias("value"),
            F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")).alias("outcome"),
        )
        checked.write(rows, batch_id)

    records = topic_stream(spark, tables_dir, source, max_files_per_trigger)
    run(each_row_once(records, RECORD_KEY).writeStream.foreachBatch(check), paths, trigger_seconds)
    return clean_table(spark, paths.root)


def checked_readings(spark: SparkSession, work_dir: str) -> BatchFolders:
    """Where a run of ``stream_clean_readings`` keeps its readings."""
    return BatchFolders(spark, f"{work_dir.rstrip('/')}/readings", CHECKED_SCHEMA, partition_cols=("outcome",))


def clean_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """The clean readings so far, also while the stream runs."""
    return checked_readings(spark, work_dir).read().where(F.col("outcome") == "clean").select(*CLEAN_COLUMNS)


def quarantine_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """The rejected records so far, with their reasons."""
    rows = checked_readings(spark, work_dir).read().where(F.col("outcome") == "quarantine")
    return rows.select("partition", "offset", "reason", "value")


def stream_dedupe_messages(
    spark: SparkSession,
    tables_dir: str,
    source: str | Topic | None = None,
    work_dir: str | None = None,
    trigger_seconds: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the first record of each payload (by broker time, partition, offset).

    An earlier copy that is read later takes the place of the one kept. The kept table is
    divided by the payload's own event date, or by a hash of payloads without one. Equal
    payloads share their section, so a batch reads and rewrites only the sections it holds.
    """
    paths = stream_paths(spark, "stream_dedupe_messages", work_dir)
    kept = KeyedSnapshot(spark, paths.table("kept"), KEPT_SCHEMA, lambda: F.col("section"))

    def first_copies(rows: DataFrame) -> DataFrame:
        first = rows.groupBy("value", "section").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("k"))
        return first.select("k.partition", "k.offset", "k.timestamp", "value", "section")

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        event_day = F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000))
        by_hash = -1 - F.pmod(F.xxhash64("value"), F.lit(64))
        rows = with_reading_fields(batch.where(F.col("value").isNotNull())).withColumn(
            "section", F.when(event_day.between(0, 100_000), event_day).otherwise(by_hash)
        )
        firsts = first_copies(rows).persist()
        try:
            kept.merge(firsts, batch_id, lambda old, new: first_copies(old.unionByName(new)))
        finally:
            firsts.unpersist()

    records = topic_stream(spark, tables_dir, source, max_files_per_trigger)
    run(records.writeStream.foreachBatch(keep_first), paths, trigger_seconds)
    return kept.read().select("partition", "offset", "timestamp", "value")


def touch_stream_ingest(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    work_dir: str | None = None,
    trigger_seconds: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Collect message events into a touch table, each touch_id once however late it is."""
    paths = stream_paths(spark, "touch_stream_ingest", work_dir)
    src = source or f"{tables_dir.rstrip('/')}/crm_touches.parquet"
    schema = load_table(spark, tables_dir, "crm_touches").schema if source is None else None
    touches = read_touch_stream(spark, src, schema, max_files_per_trigger)
    table = BatchFolders(spark, paths.table("touches"), touches.schema)
    run(each_row_once(touches, ["touch_id"]).writeStream.foreachBatch(table.write), paths, trigger_seconds)
    return table.read().select(*touches.columns)


TOUCH_SCHEMA = (
    "touch_id bigint, message_id bigint, user_id bigint, kind string, touched_at timestamp, received_at timestamp"
)


def read_touch_stream(
    spark: SparkSession, location: str, schema=None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Touch events as a stream from a Parquet folder (or a single Parquet file)."""
    folder, opts = stream_location(spark, location)
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return spark.readStream.schema(schema or TOUCH_SCHEMA).options(**opts).parquet(folder)
