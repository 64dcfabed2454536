"""Per-device aggregates and topic health reports over parsed readings.

Every aggregate here is a hash aggregate with a map-side partial step, so a device that
sends a large share of all records is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions import payload
from nimbus.functions.timecols import floor_to, seconds_between, utc_date
from nimbus.operators.readings import distinct_readings, parse_messages
from nimbus.sources.topics import RECORD_KEY

MEASURES = payload.MEASURES


def device_averages(readings: DataFrame, keys: tuple[str, ...] = ("device",)) -> DataFrame:
    """Mean of each measure per key; NULL keys form one group, NULL values are skipped."""
    return readings.groupBy(*keys).agg(*[F.avg(m).alias(m) for m in MEASURES])


def activity_summary(records: DataFrame) -> DataFrame:
    """Records, distinct records and first/last event and broker times per device."""
    readings = parse_messages(records, extra=("timestamp",)).where(F.col("device").isNotNull())
    # One row per device and record first, so the distinct count needs no second pass
    # over the raw data.
    per_record = readings.groupBy("device", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_time").alias("e0"),
        F.max("event_time").alias("e1"),
        F.min("timestamp").alias("b0"),
        F.max("timestamp").alias("b1"),
    )
    return per_record.groupBy("device").agg(
        F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.min("e0").alias("first_event"),
        F.max("e1").alias("last_event"),
        F.min("b0").alias("first_broker"),
        F.max("b1").alias("last_broker"),
    )


def daily_summary(records: DataFrame) -> DataFrame:
    """Per device and UTC event date: count, min, max and mean of each measure."""
    readings = distinct_readings(records, ("device", "event_time", *MEASURES)).where(
        F.col("device").isNotNull() & F.col("event_time").isNotNull()
    )
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in MEASURES:
        aggs += [F.min(m).alias(f"{m}_min"), F.max(m).alias(f"{m}_max"), F.avg(m).alias(f"{m}_avg")]
    return readings.groupBy("device", utc_date(F.col("event_time")).alias("day")).agg(*aggs)


def top_devices(records: DataFrame, k: int = 10) -> DataFrame:
    """The k devices with the most distinct records; ties to the smaller name."""
    counts = (
        distinct_readings(records, ("device",))
        .where(F.col("device").isNotNull())
        .groupBy("device")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    order = [F.col("records").desc(), F.col("device").asc()]
    # orderBy + limit plans as a top-k (TakeOrderedAndProject); ranking then touches
    # only k rows.
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "device", "records"
    )


def name_variants(records: DataFrame) -> DataFrame:
    """Normal forms (trimmed, lower-cased) spelled in two or more distinct ways."""
    normal = F.lower(F.regexp_replace(F.col("device"), r"(?U)^\s+|\s+$", ""))
    readings = parse_messages(records).where(F.col("device").isNotNull())
    grouped = readings.groupBy(normal.alias("normal_name")).agg(
        F.array_sort(F.collect_set("device")).alias("spellings"),
        F.count(F.lit(1)).alias("records"),
    )
    return grouped.where(F.size("spellings") >= 2)


def humidity_clamp_audit(records: DataFrame, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Share of humidity values sitting exactly on the clamp bounds, per device."""
    readings = parse_messages(records).where(F.col("device").isNotNull() & F.col("humd").isNotNull())
    out = readings.groupBy("device").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("humd") == F.lit(lo)).alias("at_zero"),
        F.count_if(F.col("humd") == F.lit(hi)).alias("at_hundred"),
    )
    return out.withColumns(
        {
            "share_zero": F.col("at_zero") / F.col("readings"),
            "share_hundred": F.col("at_hundred") / F.col("readings"),
        }
    )


def late_readings(records: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Distinct readings whose event time lies more than the threshold before broker time."""
    readings = distinct_readings(records, ("device", "event_time", "timestamp"), extra=("timestamp",))
    lag = seconds_between(F.col("timestamp"), F.col("event_time"))
    return readings.where(F.col("event_time").isNotNull() & (lag > F.lit(threshold_seconds))).select(
        "partition",
        "offset",
        "device",
        "event_time",
        F.col("timestamp").alias("broker_time"),
        lag.alias("lag_seconds"),
    )


def unknown_devices(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Sending devices with no profile row: volume and first/last broker time."""
    per_device = (
        parse_messages(records, extra=("timestamp",))
        .where(F.col("device").isNotNull())
        .groupBy("device")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )
    # Aggregated first: the anti-join then meets one row per device on each side.
    return per_device.join(profiles.select("device").distinct(), "device", "left_anti")


def silent_devices(records: DataFrame, profiles: DataFrame, hours: float = 24.0) -> DataFrame:
    """Profiled devices with no record at or after (latest broker time - hours)."""
    # One scalar (micros since the epoch) comes back to the driver, not a row set.
    latest = records.agg(F.unix_micros(F.max("timestamp")).alias("t")).first()["t"]
    last_seen = (
        parse_messages(records, extra=("timestamp",))
        .where(F.col("device").isNotNull())
        .groupBy("device")
        .agg(F.max("timestamp").alias("last_seen"))
    )
    devices = profiles.select("device").distinct()
    joined = devices.join(last_seen, "device", "left")
    if latest is None:
        return joined
    cutoff = F.timestamp_micros(F.lit(latest - int(round(hours * 3_600_000_000))))
    return joined.where(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff))


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets, repeats, offset range, gaps and time range."""
    per_offset = records.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")
    )
    out = per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
    )
    return out.select(
        "topic",
        "partition",
        "records",
        "repeated",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        "first_time",
        "last_time",
    )


def format_mix(records: DataFrame) -> DataFrame:
    """Records and distinct parsed devices per payload format."""
    parsed = payload.with_reading_fields(records, keep_fields=True)
    fmt = payload.payload_format(F.col("value"), F.col("_text"))
    return parsed.groupBy(fmt.alias("format")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("device").alias("devices")
    )


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Payloads held by two or more distinct records, with copies and broker-time span."""
    # Records are keyed by (topic, partition, offset) and grouped by value in one
    # distinct aggregate; the payload is never an aggregation buffer.
    present = records.where(F.col("value").isNotNull())
    grouped = present.groupBy("value").agg(
        F.count_distinct(*RECORD_KEY).alias("copies"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        F.col("value").cast("string").alias("value"), "copies", "first_time", "last_time"
    )


def distinct_devices_hourly(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per UTC broker hour."""
    readings = parse_messages(records, extra=("timestamp",))
    return readings.groupBy(floor_to(F.col("timestamp"), 3600).alias("hour")).agg(
        F.approx_count_distinct("device", rsd).alias("devices")
    )


def measure_quantiles(records: DataFrame, measure: str = "temp", accuracy: int = 1_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of a measure per device.

    The rank error is at most n / accuracy; 1,000 keeps it at 0.1% of a device's values
    while each per-device sketch in the map-side partial aggregate stays small.
    """
    readings = parse_messages(records).where(F.col("device").isNotNull() & F.col(measure).isNotNull())
    value = F.col(measure).cast("double")
    q = F.percentile_approx(value, [0.05, 0.5, 0.95], accuracy)
    out = readings.groupBy("device").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "device", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )
