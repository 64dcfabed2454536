"""Batch jobs over the weather topic and device profiles.

Each job takes a SparkSession and the folder that holds the tables (``<name>.parquet``)
and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions import payload
from nimbus.operators import device_reports as reports
from nimbus.operators import profiles as prof
from nimbus.operators import sensor_faults as faults
from nimbus.operators.readings import (
    clamp,
    distinct_readings,
    distinct_records,
    measures_long,
    with_reject_reason,
)
from nimbus.operators.readings import parse_messages as parse
from nimbus.session import load_table, new_work_dir
from nimbus.sources.topics import RECORD_KEY, publish, read_topic, replay_text, spread

TOPIC_TABLE = "weather_messages"
PROFILE_TABLE = "device_profiles"


def topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather topic as stored in the tables folder, spread over the cluster's cores."""
    return spread(read_topic(spark, f"{tables_dir.rstrip('/')}/{TOPIC_TABLE}.parquet"))


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, PROFILE_TABLE)


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record as a typed reading with its partition and offset."""
    return parse(topic(spark, tables_dir))


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's reading fields as text, before any cast: for checking the split alone.

    Fields are those of the line (the envelope's ``str`` member, else the whole text)
    at positions 0 to 4; missing positions are NULL.
    """
    split = payload.with_reading_fields(topic(spark, tables_dir), keep_fields=True)
    fields = F.col("_fields")
    return split.select(
        "partition",
        "offset",
        F.get(fields, payload.EVENT_TIME_FIELD).alias("time_text"),
        F.get(fields, payload.DEVICE_FIELD).alias("device"),
        *[F.get(fields, i).alias(f"{m}_text") for m, i in payload.MEASURE_FIELDS.items()],
    )


def batch_device_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temp, humd and pres per device over a full replay of the topic."""
    return reports.device_averages(parse(topic(spark, tables_dir)))


def device_averages_unwrap_off(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy averages: the envelope is split as CSV, so enveloped pres is lost."""
    return reports.device_averages(parse(topic(spark, tables_dir), unwrap=False))


def clamp_measures(
    spark: SparkSession, tables_dir: str, bounds: dict[str, tuple[float, float]] | None = None
) -> DataFrame:
    """Parsed readings with humidity (or the given columns) limited to its bounds."""
    readings = parse(topic(spark, tables_dir)).drop("event_time")
    return clamp(readings, bounds or prof.HUMIDITY_BOUNDS)


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings re-encoded as canonical enveloped UTF-8 messages."""
    readings = parse(topic(spark, tables_dir)).where(
        F.col("device").isNotNull() & F.col("event_time").isNotNull()
    )
    line = payload.encode_line(
        F.col("event_time"), F.col("device"), [F.col(m) for m in payload.MEASURES]
    )
    return readings.select(
        "partition", "offset", F.encode(payload.envelope_json(line), "UTF-8").alias("value")
    )


def dedupe_redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each (topic, partition, offset)."""
    return distinct_records(topic(spark, tables_dir)).select(*RECORD_KEY, "timestamp", "value")


def device_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.activity_summary(topic(spark, tables_dir))


def device_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_summary(topic(spark, tables_dir))


def top_devices_by_messages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_devices(topic(spark, tables_dir), k)


def device_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.name_variants(topic(spark, tables_dir))


def humidity_clamp_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.humidity_clamp_audit(topic(spark, tables_dir))


def late_reading_report(spark: SparkSession, tables_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    return reports.late_readings(topic(spark, tables_dir), threshold_seconds)


def stuck_sensor_runs(spark: SparkSession, tables_dir: str, least_readings: int = 3) -> DataFrame:
    """Runs of readings in which a sensor keeps reporting the same value."""
    return faults.stuck_runs(topic(spark, tables_dir), least_readings)


def device_level_shifts(spark: SparkSession, tables_dir: str, least: int = 10) -> DataFrame:
    """When each sensor's level changed most, to spot devices that were moved, replaced or lost their calibration."""
    return faults.level_shifts(topic(spark, tables_dir), least)


def device_gap_alerts(spark: SparkSession, tables_dir: str, times_usual: float = 10) -> DataFrame:
    """Gaps in a device's readings that are much longer than its usual interval."""
    return faults.gap_alerts(topic(spark, tables_dir), times_usual)


def unknown_device_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unknown_devices(topic(spark, tables_dir), profiles(spark, tables_dir))


def silent_devices(spark: SparkSession, tables_dir: str, hours: float = 24.0) -> DataFrame:
    return reports.silent_devices(topic(spark, tables_dir), profiles(spark, tables_dir), hours)


def partition_offset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.partition_offsets(topic(spark, tables_dir))


def message_format_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.format_mix(topic(spark, tables_dir))


def duplicate_payload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_payloads(topic(spark, tables_dir))


def approx_distinct_devices_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_devices_hourly(topic(spark, tables_dir))


def approx_measure_quantiles(spark: SparkSession, tables_dir: str, measure: str = "temp") -> DataFrame:
    return reports.measure_quantiles(topic(spark, tables_dir), measure)


def profile_completeness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.completeness(profiles(spark, tables_dir))


def profile_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.drift(topic(spark, tables_dir), profiles(spark, tables_dir))


def out_of_profile_readings(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    readings = distinct_readings(topic(spark, tables_dir), ("device", *payload.MEASURES))
    return prof.out_of_profile(readings, profiles(spark, tables_dir), k)


def device_profile_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.fit(topic(spark, tables_dir))


def device_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Devices grouped into k clusters by their mean temp, humd and pres."""
    return prof.clusters(topic(spark, tables_dir), k)


def generate_readings(
    spark: SparkSession,
    tables_dir: str,
    rows_per_device: int = 100,
    start_epoch_seconds: float = 1_775_001_600.0,
    step_seconds: float = 0.5,
    seed: int = 42,
    devices: list[str] | None = None,
) -> DataFrame:
    """Readings drawn from the device profiles, repeatable for a fixed seed."""
    return prof.generate(
        profiles(spark, tables_dir), rows_per_device, start_epoch_seconds, step_seconds, seed, devices
    )


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Split records into valid readings and a quarantine with the first failed check.

    One pass writes both tables as parts of one folder (``outcome=clean`` and
    ``outcome=quarantine``); returns the quarantine rows.
    """
    path = out_path or f"{new_work_dir(spark, 'quarantine_bad_messages')}/readings"
    checked = with_reject_reason(topic(spark, tables_dir)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    checked.write.partitionBy("outcome").parquet(path)
    return spark.read.parquet(path).where(F.col("outcome") == "quarantine").select(
        "partition", "offset", "reason", F.col("text").alias("value")
    )


def topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole topic from its earliest offset as text; nothing is committed."""

    return replay_text(topic(spark, tables_dir))


def topic_publish(spark: SparkSession, tables_dir: str, target: str | None = None, topic_name: str = "weather") -> DataFrame:
    """Publish each distinct record's payload to a topic folder; returns a replay of it."""

    target = target or f"{new_work_dir(spark, 'topic_publish')}/{topic_name}"
    values = distinct_records(topic(spark, tables_dir)).select("value")
    publish(spark, values, target, topic_name)
    return read_topic(spark, target).select(F.col("value").cast("string").alias("value"))


def simulate_and_publish_readings(
    spark: SparkSession,
    tables_dir: str,
    rows_per_device: int = 100,
    start_epoch_seconds: float = 1_775_001_600.0,
    step_seconds: float = 0.5,
    seed: int = 42,
    devices: list[str] | None = None,
    target: str | None = None,
    topic_name: str = "weather",
) -> DataFrame:
    """Simulate readings, publish them as enveloped messages, and summarize the replay.

    Returns, per device and measure, the number of messages read back from the topic
    folder and the sample mean of the parsed values.
    """

    generated = prof.generate(
        profiles(spark, tables_dir), rows_per_device, start_epoch_seconds, step_seconds, seed, devices
    )
    line = payload.encode_line(F.col("ts"), F.col("device"), [F.col(m) for m in payload.MEASURES])
    messages = generated.select(F.encode(payload.envelope_json(line), "UTF-8").alias("value"))
    target = target or f"{new_work_dir(spark, 'simulate_and_publish_readings')}/{topic_name}"
    publish(spark, messages, target, topic_name)
    readings = parse(read_topic(spark, target), measure_type="double")
    return (
        measures_long(readings, ["device"])
        .groupBy("device", "measure")
        .agg(F.count(F.lit(1)).alias("messages"), F.avg("value").alias("sample_mean"))
    )
