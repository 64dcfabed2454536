"""Topics: Kafka topics, or folders of Parquet files holding topic records.

A topic record has the Kafka source schema (``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp``, ``timestamp_type``). Offline a topic is a Parquet folder (or
a single Parquet file) of such records; with ``format="kafka"`` the same calls go to a
broker through Spark's Kafka connector, whose ``timestampType`` column is renamed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from nimbus.sources.snapshots import versions, write_entry

TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestamp_type", IntegerType()),
    ]
)
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]
RECORD_KEY = ["topic", "partition", "offset"]

# Offsets within a partition of a topic folder are this task's sequence number plus a
# base; the low bits of monotonically_increasing_id hold the in-task sequence.
_SEQUENCE_BITS = (1 << 33) - 1
#: Subfolder of a topic folder with an entry per publish; readers skip names that begin with an underscore.
PUBLISHED = "_published"


def _kafka_records(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("timestampType", "timestamp_type").select(*TOPIC_COLUMNS)


def stream_location(spark: SparkSession, location: str) -> tuple[str, dict[str, str]]:
    """Folder to scan and the reader's options, so that a single Parquet file can be streamed.

    The file system that holds ``location`` says whether it is a file, so any path that
    Spark can read will do.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isFile():
        return files.getFileStatus(path).getPath().getParent().toString(), {"pathGlobFilter": path.getName()}
    return location, {}


def read_topic(
    spark: SparkSession,
    location: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The whole topic from its earliest offset, as a batch DataFrame; commits nothing."""
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("subscribe", location)
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("endingOffsets", "latest")
        return _kafka_records(spark.read.format("kafka").options(**opts).load())
    return spark.read.schema(TOPIC_SCHEMA).options(**opts).format(format).load(location)


def read_topic_stream(
    spark: SparkSession,
    location: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as an unbounded stream from its earliest offset.

    Progress is held by the query's checkpoint, so a restart resumes where it stopped.
    """
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("subscribe", location)
        opts.setdefault("startingOffsets", "earliest")
        return _kafka_records(spark.readStream.format("kafka").options(**opts).load())
    folder, only = stream_location(spark, location)
    opts = only | opts
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return spark.readStream.schema(TOPIC_SCHEMA).options(**opts).format(format).load(folder)


def spread(records: DataFrame) -> DataFrame:
    """Hash-partition a batch topic read that arrives in fewer splits than the cluster's cores.

    A topic stored as one large row group or file is read by one task, and everything up to
    the first shuffle (decoding and parsing every payload) would run in it. Partitioning
    by the record key spreads that work and is what a later dedupe by the key needs
    anyway. A large topic has far more splits than cores and is left as it is.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores, *RECORD_KEY)


def replay_text(records: DataFrame) -> DataFrame:
    """Records with the value as UTF-8 text: partition, offset, broker_time, value."""
    return records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        F.col("value").cast("string").alias("value"),
    )


def publish(
    spark: SparkSession,
    values: DataFrame,
    location: str,
    topic: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Append unkeyed messages (column ``value``, text or binary) to a topic.

    Kafka assigns partitions and offsets itself. In a topic folder each writing task is
    one partition and offsets go on after those of the last publish, which are kept beside
    the records. So publishing twice stores every message twice.
    """
    value = F.col("value").cast("binary")
    if format == "kafka":
        opts = dict(options or {})
        opts.setdefault("topic", topic)
        values.select(value.alias("value")).write.format("kafka").options(**opts).save()
        return
    number = next(versions(spark, f"{location}/{PUBLISHED}"), -1)
    base = _next_offset(spark, location, number)
    # The entry says where offsets go on only once the messages are written, so that an interrupted publish is noticed.
    entry = f"{location}/{PUBLISHED}/v={number + 1}"
    write_entry(spark, [{"next_offset": None}], entry)
    sequence = F.monotonically_increasing_id().bitwiseAND(F.lit(_SEQUENCE_BITS))
    records = values.select(
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.lit(base) + sequence).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    )
    written = Observation()
    records.observe(written, F.max("offset").alias("last")).write.mode("append").format(format).options(**(options or {})).save(location)
    last = written.get["last"]
    write_entry(spark, [{"next_offset": base if last is None else last + 1}], entry)


def _next_offset(spark: SparkSession, location: str, number: int) -> int:
    """Where the last publish (the ``number``-th) ended. If it was interrupted, or the topic comes from elsewhere, its records tell."""
    if number >= 0:
        known = spark.read.schema("next_offset bigint").json(f"{location}/{PUBLISHED}/v={number}").agg(F.max("next_offset")).first()[0]
        if known is not None:
            return known
    try:
        last = read_topic(spark, location).agg(F.max("offset")).first()[0]
    except AnalysisException:
        return 0
    return 0 if last is None else last + 1
