"""Readings: topic records parsed into typed columns, and record-level cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions import payload
from nimbus.sources.topics import RECORD_KEY

READING_COLUMNS = ["partition", "offset", "device", "temp", "humd", "pres", "event_time"]


def parse_messages(
    records: DataFrame,
    unwrap: bool = True,
    measure_type: str = "float",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Every topic record as a reading: partition, offset, device, measures, event_time.

    Repeated records are kept. ``extra`` names record columns to carry along (for
    example ``timestamp`` or ``topic``). Works on batch and streaming input alike.
    """
    parsed = payload.with_reading_fields(records, unwrap=unwrap, measure_type=measure_type)
    return parsed.select(*READING_COLUMNS, *extra)


def distinct_records(records: DataFrame) -> DataFrame:
    """One copy per (topic, partition, offset); copies of a record are identical."""
    return records.dropDuplicates(RECORD_KEY)


def distinct_readings(records: DataFrame, columns: tuple[str, ...], extra: tuple[str, ...] = ()) -> DataFrame:
    """Parsed readings of distinct records, holding only the record key and ``columns``.

    Copies of a record are identical, so their parsed columns are too: parsing first and
    taking ``distinct()`` over the key and the needed columns shuffles a few typed
    columns instead of the raw payload, as a hash aggregate with no buffers.
    """
    parsed = parse_messages(records, extra=tuple(c for c in ("topic", *extra) if c not in READING_COLUMNS))
    keep = list(dict.fromkeys([*RECORD_KEY, *columns]))
    return parsed.select(*keep).distinct()


def clamp(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Limit columns to [lo, hi]; NULL and NaN pass through, other columns are untouched."""
    out = df
    for name, (lo, hi) in bounds.items():
        c = F.col(name)
        dtype = dict(df.dtypes)[name]
        lo_c, hi_c = F.lit(lo).cast(dtype), F.lit(hi).cast(dtype)
        out = out.withColumn(
            name,
            F.when(c.isNull() | F.isnan(c), c).otherwise(F.greatest(lo_c, F.least(c, hi_c))),
        )
    return out


def with_reject_reason(records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Parsed records with ``reason`` (first failed check, NULL when valid) and ``text``."""
    parsed = payload.with_reading_fields(records, keep_fields=True)
    return parsed.select(
        *READING_COLUMNS,
        *extra,
        payload.reject_reason(F.col("value")).alias("reason"),
        F.col("_text").alias("text"),
    )


def measures_long(readings: DataFrame, keep: list[str]) -> DataFrame:
    """One row per reading and measure with a non-NULL value (``measure``, ``value`` double)."""
    stacked = readings.select(
        *keep,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                    for m in payload.MEASURES
                ]
            )
        ).alias("_m"),
    )
    return stacked.select(*keep, "_m.measure", "_m.value").where(F.col("value").isNotNull())
