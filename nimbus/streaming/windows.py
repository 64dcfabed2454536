"""Event-time streams: late-data routing, profile alerts, windows, sessions, hourly rollups.

Windowed results are kept in keyed snapshot tables (see ``nimbus.sources.snapshots``).
Each micro-batch is first reduced to partial aggregates (counts, sums, minima, maxima)
per key, and only those partials are merged into the parts of the table the batch
touches (days of event time). Late readings therefore update their past windows
exactly, the stream keeps no unbounded aggregation state, and a replayed batch
rebuilds the same table version.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from nimbus.functions.payload import MEASURES
from nimbus.functions.timecols import floor_to, plus_seconds, seconds_between
from nimbus.operators.profiles import out_of_profile
from nimbus.operators.readings import parse_messages
from nimbus.session import load_table
from nimbus.sources.snapshots import BatchFolders, KeyedSnapshot, day_of
from nimbus.sources.topics import RECORD_KEY, TOPIC_SCHEMA
from nimbus.streaming.common import Topic, each_row_once, held, run, stream_paths, topic_stream

DEFAULT_LATE_SECONDS = 600.0

TUMBLING_SCHEMA = StructType(
    [
        StructField("device", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("readings", LongType()),
        *[StructField(m, DoubleType()) for m in MEASURES],
    ]
)
PROGRESS_SCHEMA = StructType([StructField("newest_us", LongType())])


LATE_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("device", StringType()),
        StructField("event_time", TimestampType()),
        StructField("broker_time", TimestampType()),
        StructField("late", BooleanType()),
    ]
)


def _run_on_readings(spark, paths, tables_dir, source, trigger_seconds, max_files_per_trigger, handle) -> None:
    """Parse each distinct record once and pass the readings of every micro-batch to ``handle``."""
    records = topic_stream(spark, tables_dir, source, max_files_per_trigger)
    readings = parse_messages(each_row_once(records, RECORD_KEY), extra=("timestamp",))
    run(readings.writeStream.foreachBatch(held(handle)), paths, trigger_seconds)


def is_late(late_seconds: float) -> Column:
    """Event time more than ``late_seconds`` before the record's own broker time."""
    return F.coalesce(seconds_between(F.col("timestamp"), F.col("event_time")) > F.lit(late_seconds), F.lit(False))


def stream_late_data_split(
    spark: SparkSession,
    tables_dir: str,
    source: str | Topic | None = None,
    work_dir: str | None = None,
    trigger_seconds: float | None = None,
    max_files_per_trigger: int | None = None,
    late_seconds: float = DEFAULT_LATE_SECONDS,
) -> DataFrame:
    """Route late readings to a side table (``late=true``) and the rest to the main table."""
    paths = stream_paths(spark, "stream_late_data_split", work_dir)
    table = BatchFolders(spark, paths.table("readings"), LATE_SCHEMA, partition_cols=("late",))

    def route(readings: DataFrame, batch_id: int) -> None:
        broker_time = F.col("timestamp").alias("broker_time")
        table.write(
            readings.select("partition", "offset", "device", "event_time", broker_time, is_late(late_seconds).alias("late")),
            batch_id,
        )

    _run_on_readings(spark, paths, tables_dir, source, trigger_seconds, max_files_per_trigger, route)
    return table.read().select(*LATE_SCHEMA.names)


def stream_profile_alerts(
    spark: SparkSession,
    tables_dir: str,
    source: str | Topic | None = None,
    work_dir: str | None = None,
    trigger_seconds: float | None = None,
    max_files_per_trigger: int | None = None,
    k: float = 3.0,
) -> DataFrame:
    """Append an alert per streamed measure beyond k profile stddevs (stream-static join)."""
    paths = stream_paths(spark, "stream_profile_alerts", work_dir)
    profiles = load_table(spark, tables_dir, "device_profiles")

    def alerts(readings: DataFrame) -> DataFrame:
        return out_of_profile(readings, profiles, k, keep=("timestamp",)).withColumnRenamed("timestamp", "broker_time")

    schema = alerts(parse_messages(spark.createDataFrame([], TOPIC_SCHEMA), extra=("timestamp",))).schema
    table = BatchFolders(spark, paths.table("alerts"), schema)
    write = lambda readings, batch_id: table.write(alerts(readings), batch_id)
    _run_on_readings(spark, paths, tables_dir, source, trigger_seconds, max_files_per_trigger, write)
    return table.read().select(*schema.names)


# ---------------------------------------------------------------- windowed partials


def _partial_schema(keys: list[tuple[str, object]], with_measures: tuple[str, ...]) -> StructType:
    fields = [StructField(name, dtype) for name, dtype in keys]
    fields.append(StructField("readings", LongType()))
    for m in with_measures:
        fields += [StructField(f"s_{m}", DoubleType()), StructField(f"n_{m}", LongType())]
    return StructType(fields)


def _partials(readings: DataFrame, keys: list[str], measures: tuple[str, ...]) -> DataFrame:
    return readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.sum(F.col(m).cast("double")).alias(f"s_{m}") for m in measures],
        *[F.count(m).alias(f"n_{m}") for m in measures],
    )


def _add_partials(keys: list[str], measures: tuple[str, ...], newest: tuple[str, ...] = ()):
    def combine(old: DataFrame, batch: DataFrame) -> DataFrame:
        return old.unionByName(batch).groupBy(*keys).agg(
            F.sum("readings").alias("readings"),
            *[F.sum(f"s_{m}").alias(f"s_{m}") for m in measures],
            *[F.sum(f"n_{m}").alias(f"n_{m}") for m in measures],
            *[F.max(c).alias(c) for c in newest],
        )

    return combine


def _means(table: DataFrame, measures: tuple[str, ...]) -> list[Column]:
    return [F.try_divide(F.col(f"s_{m}"), F.col(f"n_{m}")).alias(m) for m in measures]


def _windowed_stream(
    spark: SparkSession,
    job: str,
    tables_dir: str,
    source: str | None,
    work_dir: str | None,
    trigger_seconds: float | None,
    max_files_per_trigger: int | None,
    prepare,
    key_fields: list[tuple[str, object]],
    time_key: str,
    measures: tuple[str, ...],
    part_seconds: int = 86_400,
) -> KeyedSnapshot:
    """Run a stream whose batches are reduced by ``prepare`` and merged as partials."""
    paths = stream_paths(spark, job, work_dir)
    keys = [k for k, _ in key_fields]
    table = KeyedSnapshot(
        spark, paths.table(job), _partial_schema(key_fields, measures), day_of(time_key, part_seconds)
    )
    combine = _add_partials(keys, measures)

    def merge(batch: DataFrame, batch_id: int) -> None:
        partial = _partials(prepare(batch), keys, measures).persist()
        try:
            table.merge(partial, batch_id, combine)
        finally:
            partial.unpersist()

    _run_on_readings(spark, paths, tables_dir, source, trigger_seconds, max_files_per_trigger, merge)
    return table


def _on_time(late_seconds: float):
    def prepare(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("device").isNotNull() & F.col("event_time").isNotNull() & ~is_late(late_seconds))

    return prepare


def stream_tumbling_window_averages(
    spark: SparkSession,
    tables_dir: str,
    source: str | Topic | None = None,
    work_dir: str | None = None,
    trigger_seconds: float | None = None,
    max_files_per_trigger: int | None = None,
    window_seconds: float = 60.0,
    late_seconds: float = DEFAULT_LATE_SECONDS,
    part_seconds: int = 86_400,
) -> DataFrame:
    """Per-device averages over epoch-aligned event-time windows, late readings left out.

    Two outputs: the keyed table of all windows (returned), and ``closed_windows``. A window
    closes when the newest broker time read is at least ``late_seconds`` past its end. If
    records are read out of order, a reading that counts can still arrive afterwards; the
    window is then written there again, and readers see its newest version.
    """
    paths = stream_paths(spark, "stream_tumbling_window_averages", work_dir)
    keys = ["device", "window_start"]
    # The last batch that had readings of a window is kept with it, so that changed windows are found without a join.
    schema = _partial_schema([("device", StringType()), ("window_start", TimestampType())], MEASURES).add("changed_in", LongType())
    table = KeyedSnapshot(spark, paths.table("windows"), schema, day_of("window_start", part_seconds))
    closed = BatchFolders(spark, paths.table("closed_windows"), TUMBLING_SCHEMA)
    progress = BatchFolders(spark, paths.table("_progress"), PROGRESS_SCHEMA)
    combine = _add_partials(keys, MEASURES, newest=("changed_in",))
    on_time = _on_time(late_seconds)
    late_us = int(round(late_seconds * 1_000_000))

    def finished(rows: DataFrame) -> DataFrame:
        return rows.select(
            "device",
            "window_start",
            plus_seconds(F.col("window_start"), window_seconds).alias("window_end"),
            "readings",
            *_means(rows, MEASURES),
        )

    def merge(batch: DataFrame, batch_id: int) -> None:
        prepared = on_time(batch).withColumn("window_start", floor_to(F.col("event_time"), window_seconds))
        partial = _partials(prepared, keys, MEASURES).withColumn("changed_in", F.lit(batch_id).cast("bigint")).persist()
        try:
            touched = table.merge(partial, batch_id, combine)
            newest = batch.agg(F.unix_micros(F.max("timestamp")).alias("t")).first()["t"]
            before = progress.read(batches=[batch_id - 1]).agg(F.max("newest_us").alias("t")).first()["t"]
            high = max((v for v in (newest, before) if v is not None), default=None)
            progress.write(spark.createDataFrame([(high,)], "newest_us bigint").coalesce(1), batch_id)
            if high is None:
                return
            closes_us = F.unix_micros(plus_seconds(F.col("window_start"), window_seconds)) + F.lit(late_us)
            # Only windows of this batch, and those whose end plus lateness lies between the old and the new time, can be due.
            day_us, reach_us = int(part_seconds) * 1_000_000, late_us + int(round(window_seconds * 1_000_000))
            due = None if before is None else {str(day) for day in range((before - reach_us) // day_us, (high - late_us) // day_us + 1)}
            windows = table.read(before=batch_id + 1, parts=None if due is None else sorted(due | set(touched))).where(closes_us <= F.lit(high))
            if before is not None:
                windows = windows.where((closes_us > F.lit(before)) | (F.col("changed_in") == F.lit(batch_id)))
            closed.write(finished(windows), batch_id)
        finally:
            partial.unpersist()

    _run_on_readings(spark, paths, tables_dir, source, trigger_seconds, max_files_per_trigger, merge)
    return finished(table.read())


def closed_windows(spark: SparkSession, work_dir: str) -> DataFrame:
    """The closed windows of a tumbling-window run, each once in its newest version."""
    rows = BatchFolders(spark, f"{work_dir.rstrip('/')}/closed_windows", TUMBLING_SCHEMA).read()
    newest = rows.groupBy("device", "window_start").agg(F.max(F.struct("batch_id", *TUMBLING_SCHEMA.names[2:])).alias("w"))
    return newest.select("device", "window_start", *[f"w.{c}" for c in TUMBLING_SCHEMA.names[2:]])


def sliding_starts(ts: Column, length_seconds: float, slide_seconds: float) -> Column:
    """Starts of every window [start, start + length) holding ``ts``, starts on the slide grid."""
    n = math.ceil(length_seconds / slide_seconds)
    last = floor_to(ts, slide_seconds)
    starts = F.array(*[plus_seconds(last, -i * slide_seconds) for i in range(n)])
    return F.filter(starts, lambda s: ts < plus_seconds(s, length_seconds))


def stream_sliding_window_averages(
    spark: SparkSession,
    tables_dir: str,
    source: str | Topic | None = None,
    work_dir: str | None = None,
    trigger_seconds: float | None = None,
    max_files_per_trigger: int | None = None,
    length_seconds: float = 600.0,
    slide_seconds: float = 300.0,
    late_seconds: float = DEFAULT_LATE_SECONDS,
    part_seconds: int = 86_400,
) -> DataFrame:
    """Per-device average temperature over overlapping event-time windows."""
    on_time = _on_time(late_seconds)

    def prepare(batch: DataFrame) -> DataFrame:
        starts = sliding_starts(F.col("event_time"), length_seconds, slide_seconds)
        return on_time(batch).withColumn("window_start", F.explode(starts))

    table = _windowed_stream(
        spark,
        "stream_sliding_window_averages",
        tables_dir,
        source,
        work_dir,
        trigger_seconds,
        max_files_per_trigger,
        prepare,
        [("device", StringType()), ("window_start", TimestampType())],
        "window_start",
        ("temp",),
        part_seconds,
    )
    rows = table.read()
    return rows.select(
        "device",
        "window_start",
        plus_seconds(F.col("window_start"), length_seconds).alias("window_end"),
        "readings",
        *_means(rows, ("temp",)),
    )


def stream_hourly_rollup_upsert(
    spark: SparkSession,
    tables_dir: str,
    source: str | Topic | None = None,
    work_dir: str | None = None,
    trigger_seconds: float | None = None,
    max_files_per_trigger: int | None = None,
    part_seconds: int = 86_400,
) -> DataFrame:
    """Hourly per-device rollup, late readings merged into their past hours."""

    def prepare(batch: DataFrame) -> DataFrame:
        valid = batch.where(F.col("device").isNotNull() & F.col("event_time").isNotNull())
        return valid.withColumn("hour", floor_to(F.col("event_time"), 3600))

    table = _windowed_stream(
        spark,
        "stream_hourly_rollup_upsert",
        tables_dir,
        source,
        work_dir,
        trigger_seconds,
        max_files_per_trigger,
        prepare,
        [("device", StringType()), ("hour", TimestampType())],
        "hour",
        MEASURES,
        part_seconds,
    )
    rows = table.read()
    return rows.select("device", "hour", "readings", *_means(rows, MEASURES))


# ---------------------------------------------------------------- sessions


SLOT_SCHEMA = StructType(
    [
        StructField("device", StringType()),
        StructField("slot", LongType()),
        StructField("first", TimestampType()),
        StructField("last", TimestampType()),
        StructField("readings", LongType()),
    ]
)


def sessions_from_slots(slots: DataFrame, gap_seconds: float) -> DataFrame:
    """Sessions from per-slot (slot width = gap) first/last times and counts.

    Two readings in one slot are never more than the gap apart, so a session can only
    break between consecutive occupied slots of a device; the window below walks one
    row per occupied slot, bounded by the time span rather than the data volume.
    """
    w = Window.partitionBy("device").orderBy("slot")
    gap_us = int(round(gap_seconds * 1_000_000))
    prev_last = F.lag(F.unix_micros(F.col("last"))).over(w)
    starts = slots.withColumn(
        "_new", F.when(prev_last.isNull() | (F.unix_micros(F.col("first")) - prev_last > F.lit(gap_us)), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("device", "_session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("readings").alias("readings"),
    ).drop("_session")


def slot_partials(readings: DataFrame, gap_seconds: float) -> DataFrame:
    gap_us = int(round(gap_seconds * 1_000_000))
    valid = readings.where(F.col("device").isNotNull() & F.col("event_time").isNotNull())
    return valid.groupBy("device", F.floor(F.unix_micros(F.col("event_time")) / F.lit(gap_us)).alias("slot")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("readings")
    )


def _add_slots(old: DataFrame, batch: DataFrame) -> DataFrame:
    return old.unionByName(batch).groupBy("device", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("readings").alias("readings")
    )


def stream_device_sessions(
    spark: SparkSession,
    tables_dir: str,
    source: str | Topic | None = None,
    work_dir: str | None = None,
    trigger_seconds: float | None = None,
    max_files_per_trigger: int | None = None,
    gap_seconds: float = 1800.0,
) -> DataFrame:
    """Sessions of activity per device: runs of readings with gaps of at most ``gap_seconds``."""
    paths = stream_paths(spark, "stream_device_sessions", work_dir)
    gap_us = int(round(gap_seconds * 1_000_000))
    # Parts are days of the slot key itself, so a slot never moves between parts.
    table = KeyedSnapshot(
        spark, paths.table("slots"), SLOT_SCHEMA, lambda: F.floor(F.col("slot") * F.lit(gap_us) / F.lit(86_400_000_000))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        partial = slot_partials(batch, gap_seconds).persist()
        try:
            table.merge(partial, batch_id, _add_slots)
        finally:
            partial.unpersist()

    _run_on_readings(spark, paths, tables_dir, source, trigger_seconds, max_files_per_trigger, merge)
    return sessions_from_slots(table.read(), gap_seconds)
