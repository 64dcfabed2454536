"""Batch jobs over the history table of running averages (and its reconciliation with the topic)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators import history as hist
from nimbus.operators.device_reports import device_averages
from nimbus.operators.readings import parse_messages
from nimbus.plans.telemetry import topic
from nimbus.session import load_table, new_work_dir

HISTORY_TABLE = "weather_history"


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, HISTORY_TABLE)


def history_write_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each history row's write time, recovered from its version-1 uuid."""
    return hist.with_write_time(history(spark, tables_dir)).select("uuid", "written_at")


def history_latest_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.latest_per_device(history(spark, tables_dir))


def history_dedupe_retries(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Rewrite the history without rows that retried batches wrote twice; returns the kept rows.

    The cleaned table is written to ``out_path`` (a fresh folder below the session's work
    root by default), never over the table being read.
    """
    path = out_path or f"{new_work_dir(spark, 'history_dedupe_retries')}/weather_history"
    hist.dedupe_retries(history(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def thin_average_history(
    spark: SparkSession, tables_dir: str, keep_days: float = 7, out_path: str | None = None
) -> DataFrame:
    """Rewrite the history with recent rows whole and one row per device and day before that.

    The thinned table is written to ``out_path`` (a fresh folder by default), so a failed run
    leaves the old table whole.
    """
    path = out_path or f"{new_work_dir(spark, 'thin_average_history')}/weather_history"
    hist.thin(history(spark, tables_dir), keep_days).write.parquet(path)
    return spark.read.parquet(path)


def history_topic_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices of the history and of the topic side by side, with latest vs recomputed temp."""
    left = (
        hist.latest_per_device(history(spark, tables_dir))
        .where(F.col("device").isNotNull())
        .select("device", F.col("temp").alias("history_temp"), F.lit(True).alias("in_history"))
    )
    right = (
        device_averages(parse_messages(topic(spark, tables_dir)))
        .where(F.col("device").isNotNull())
        .select("device", F.col("temp").alias("topic_temp"), F.lit(True).alias("in_topic"))
    )
    both = left.join(right, "device", "full_outer")
    return both.select(
        "device",
        F.coalesce("in_history", F.lit(False)).alias("in_history"),
        F.coalesce("in_topic", F.lit(False)).alias("in_topic"),
        "history_temp",
        "topic_temp",
        (F.col("topic_temp") - F.col("history_temp")).alias("temp_diff"),
    )


def assign_row_ids(spark: SparkSession, tables_dir: str, run_name: str = "history") -> DataFrame:
    return hist.assign_row_ids(history(spark, tables_dir), run_name)


def replay_average_history(spark: SparkSession, tables_dir: str, interval_seconds: float = 5.0) -> DataFrame:
    """Running averages per device, one trigger per epoch-aligned broker-time interval."""
    readings = parse_messages(topic(spark, tables_dir), extra=("timestamp",))
    return hist.replay_interval_history(readings, interval_seconds)
