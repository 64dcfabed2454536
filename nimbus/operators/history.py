"""The history table of running averages: write times, latest rows, retries, replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions import payload
from nimbus.functions.uuids import key_uuid, v1_written_at
from nimbus.functions.timecols import floor_to, utc_date

HISTORY_COLUMNS = ["uuid", "temp", "humd", "pres", "device", "batch_id"]
MEASURES = payload.MEASURES


def with_write_time(history: DataFrame) -> DataFrame:
    """History rows with ``written_at`` recovered from their version-1 uuid."""
    return history.withColumn("written_at", v1_written_at(F.col("uuid")))


def latest_per_device(history: DataFrame) -> DataFrame:
    """Each device's most recently written row; NULL write times rank last, ties to the larger uuid.

    The aggregate has a partial step, so a hot device's rows never meet in one task.
    """
    timed = with_write_time(history)
    rank_key = F.struct(
        F.col("written_at").isNotNull().alias("has_time"),
        F.col("written_at").alias("written_at"),
        F.col("uuid").alias("uuid"),
        *[F.col(c).alias(c) for c in ("temp", "humd", "pres", "batch_id")],
    )
    best = timed.groupBy("device").agg(F.max(rank_key).alias("r"))
    return best.select(
        "device", "r.uuid", "r.written_at", "r.temp", "r.humd", "r.pres", "r.batch_id"
    )


def dedupe_retries(history: DataFrame) -> DataFrame:
    """Drop rows a retried micro-batch wrote again under new uuids.

    Rows with a batch number that agree in device, batch and averages (NULL equal to
    NULL) keep only the earliest written, ties to the smaller uuid; rows without a batch
    number are all kept.
    """
    timed = with_write_time(history)
    group = ["device", "batch_id", "temp", "humd", "pres"]
    first = F.min(
        F.struct(F.col("written_at").isNull().alias("no_time"), "written_at", "uuid")
    ).alias("keep")
    # groupBy treats NULLs as equal and compares doubles exactly, as the rule asks.
    kept = (
        timed.where(F.col("batch_id").isNotNull())
        .groupBy(*group)
        .agg(first)
        .select(F.col("keep.uuid").alias("uuid"), *group)
    )
    untouched = timed.where(F.col("batch_id").isNull()).select("uuid", *group)
    return kept.unionByName(untouched).select(*HISTORY_COLUMNS)


def thin(history: DataFrame, keep_days: float = 7) -> DataFrame:
    """All rows of the last ``keep_days`` days, and of each earlier UTC date every device's last row.

    The averages are cumulative, so a day's last row stands for all before it. Rows without
    a write time are kept. Ties go to the larger uuid.
    """
    timed = with_write_time(history)
    newest = timed.agg(F.unix_micros(F.max("written_at"))).first()[0]
    recent = F.unix_micros("written_at") >= F.lit(newest) - F.lit(round(keep_days * 86_400_000_000))
    split = timed.withColumn("recent", F.coalesce(recent, F.lit(True)))
    last = F.max(F.struct("written_at", *HISTORY_COLUMNS)).alias("last")
    older = split.where(~F.col("recent")).groupBy("device", utc_date(F.col("written_at")).alias("day")).agg(last)
    return split.where("recent").select(*HISTORY_COLUMNS).unionByName(older.select("last.*").select(*HISTORY_COLUMNS))


def assign_row_ids(history: DataFrame, run_name: str) -> DataFrame:
    """Name-based row ids from (run name, batch_id, device); NULL batch gives NULL."""
    row_id = key_uuid(F.lit(run_name), F.col("batch_id"), F.col("device"))
    return history.select("uuid", F.when(F.col("batch_id").isNotNull(), row_id).alias("row_id"))


def replay_interval_history(readings: DataFrame, interval_seconds: float = 5.0) -> DataFrame:
    """Running averages per device as if each broker-time interval were one trigger.

    Sums and counts are first combined per (device, interval), so the running-total
    window walks one row per interval in which the device sent something, not one row
    per record; its size is bounded by the time span, not by the data volume.
    """
    start = floor_to(F.col("timestamp"), interval_seconds)
    per_interval = readings.groupBy("device", start.alias("interval_start")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(m).cast("double")).alias(f"s_{m}") for m in MEASURES],
        *[F.count(m).alias(f"c_{m}") for m in MEASURES],
    )
    w = Window.partitionBy("device").orderBy("interval_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = per_interval.select(
        "interval_start",
        "device",
        *[F.try_divide(F.sum(f"s_{m}").over(w), F.sum(f"c_{m}").over(w)).alias(m) for m in MEASURES],
        F.sum("n").over(w).alias("records"),
    )
    return running

