"""Sensor faults that show in the order of a device's readings: stuck values, sudden gaps and changed levels.

A device's readings are put in order within chunks of event time, so that a device with a
large share of all records is spread over many tasks. What crosses the border between two
chunks is settled afterwards from a few rows per chunk. ``level_shifts`` needs more of these
rows, so there devices with few readings have a single chunk.

The number of tasks follows the number of records, so that a task puts a bounded number of
values in order however long the topic is.

Repeated records and producer retries give readings with equal times. In order they follow
each other, so they are passed over there and need no deduplication of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions import payload
from nimbus.operators.quantiles import exact_quantiles
from nimbus.operators.readings import parse_messages

CHUNK_SECONDS = 3600
#: Values that a task puts in order, on average.
TASK_VALUES = 250_000
#: Groups in which devices are counted to find those with many values.
DEVICE_GROUPS = 250_000


def _chunk(micros: str, seconds: int) -> Column:
    return F.floor(F.col(micros) / F.lit(seconds * 1_000_000))


def _tasks(records: DataFrame) -> int:
    """Into how many tasks the values of ``records`` are dealt: a record has one for each measure.

    Shuffled values are small and compress well. Partitions that Spark sizes by their bytes would
    hold millions of them, which take many times that memory once they are sorted.
    """
    values = records.count() * len(payload.MEASURES)
    return max(records.sparkSession.sparkContext.defaultParallelism, -(-values // TASK_VALUES))


def _device_group() -> Column:
    return F.pmod(F.xxhash64("device"), F.lit(DEVICE_GROUPS)).alias("device_group")


def _large_groups(records: DataFrame) -> DataFrame:
    """Groups of devices that have over a tenth of the values that one task puts in order.

    The number of groups is fixed, so this table stays small however many devices there are.
    """
    counts = parse_messages(records).groupBy(_device_group()).count()
    return counts.where(F.col("count") * len(payload.MEASURES) > TASK_VALUES // 10).select("device_group", F.lit(True).alias("large"))


def stuck_runs(records: DataFrame, least: int = 3, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Runs of at least ``least`` successive readings of a device in which a measure has the same value.

    Each measure is judged on its own non-NULL values. Readings with equal time and value
    count once; different values at one time are ordered by value.
    """
    tasks = _tasks(records)
    readings = parse_messages(records).where(F.col("device").isNotNull() & F.col("event_time").isNotNull())
    # Adding 0 turns -0 into 0.
    each = F.array(*[F.struct(F.lit(m).alias("measure"), (F.col(m) + F.lit(0).cast("float")).alias("value")) for m in payload.MEASURES])
    chunk = ["device", "measure", "chunk"]
    values = (
        readings.select("device", F.unix_micros("event_time").alias("t"), F.explode(each).alias("m"))
        .select("device", "m.measure", "t", "m.value", _chunk("t", chunk_seconds).alias("chunk"))
        .where(F.col("value").isNotNull())
        .repartition(tasks, *chunk)
    )
    in_order = Window.partitionBy(*chunk).orderBy("t", "value")
    same = F.col("value") == F.lag("value").over(in_order)
    marked = values.select(
        *chunk,
        "t",
        "value",
        F.when(same, 0).otherwise(1).alias("starts"),
        F.when(same & (F.col("t") == F.lag("t").over(in_order)), 0).otherwise(1).alias("counts"),
        F.lead("t").over(in_order).isNull().alias("last"),
    )
    runs = (
        marked.withColumn("run", F.sum("starts").over(in_order))
        .groupBy(*chunk, "run")
        .agg(F.first("value").alias("value"), F.min("t").alias("t0"), F.max("t").alias("t1"), F.sum("counts").alias("readings"), F.max("last").alias("last"))
    )
    # A chunk's first and last run may go on in the chunk before or after it.
    across = Window.partitionBy("device", "measure").orderBy("chunk", "run")
    goes_on = (F.col("run") == 1) & (F.col("value") == F.lag("value").over(across)) & F.lag("last").over(across)
    joined = (
        runs.where((F.col("run") == 1) | F.col("last") | (F.col("readings") >= least))
        .repartition(tasks, "device", "measure")
        .withColumn("starts", F.when(goes_on, 0).otherwise(1))
    )
    return (
        joined.withColumn("run", F.sum("starts").over(across))
        .groupBy("device", "measure", "run")
        .agg(F.min("t0").alias("t0"), F.max("t1").alias("t1"), F.first("value").alias("value"), F.sum("readings").alias("readings"))
        .where(F.col("readings") >= least)
        .select("device", "measure", F.timestamp_micros("t0").alias("run_start"), F.timestamp_micros("t1").alias("run_end"), "value", "readings")
    )


def gap_alerts(records: DataFrame, times: float = 10, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Gaps between a device's readings that are more than ``times`` as long as its median interval.

    The time from the last reading to the newest broker time is a gap that is still open: it
    is judged alike, has no end, and isn't part of the median.
    """
    # One number comes back to the driver.
    newest = records.agg(F.unix_micros(F.max("timestamp"))).first()[0]
    moments = (
        parse_messages(records)
        .where(F.col("device").isNotNull() & F.col("event_time").isNotNull())
        .select("device", F.unix_micros("event_time").alias("t"))
        .withColumn("chunk", _chunk("t", chunk_seconds))
        .repartition(_tasks(records), "device", "chunk")
    )
    before = F.lag("t").over(Window.partitionBy("device", "chunk").orderBy("t"))
    inside = moments.select("device", before.alias("start"), F.col("t").alias("end"))
    spans = moments.groupBy("device", "chunk").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    by_chunk = Window.partitionBy("device").orderBy("chunk")
    spans = spans.select("device", "first", "last", F.lag("last").over(by_chunk).alias("before"), F.lead("first").over(by_chunk).alias("after"))
    between = spans.select("device", F.col("before").alias("start"), F.col("first").alias("end"))
    intervals = inside.union(between).where("end > start").withColumn("gap", F.col("end") - F.col("start"))
    usual = exact_quantiles(intervals, ["device"], "gap", {"usual": 50}).select("device", "usual")
    still_open = spans.where("after is null").select(
        "device", F.col("last").alias("start"), F.lit(None).cast("bigint").alias("end"), (F.lit(newest).cast("bigint") - F.col("last")).alias("gap")
    )
    return (
        intervals.union(still_open)
        .join(usual, "device")
        .where(F.col("gap") > F.col("usual") * F.lit(times))
        .select(
            "device",
            F.timestamp_micros("start").alias("gap_start"),
            F.timestamp_micros("end").alias("gap_end"),
            (F.col("gap") / 1e6).alias("gap_seconds"),
            (F.col("usual") / 1e6).alias("usual_seconds"),
        )
    )


def level_shifts(records: DataFrame, least: int = 10, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """The moment at which each measure of a device changed its level most.

    That is where splitting the values in time takes most off their squared deviations from the
    mean (``explained``, a share), with at least ``least`` values on both sides; of nearly equal
    splits the earliest. Readings with equal time and value count once.
    """
    tasks = _tasks(records)
    readings = parse_messages(records).where(F.col("device").isNotNull() & F.col("event_time").isNotNull())
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in payload.MEASURES])
    series = ["device", "measure"]
    chunk = [*series, "chunk"]
    values = (
        readings.select("device", _device_group(), F.unix_micros("event_time").alias("t"), *payload.MEASURES)
        .join(F.broadcast(_large_groups(records)), "device_group", "left")
        # Few values stay in one chunk. Cut by time, those of a device that seldom reports would have a chunk each.
        .withColumn("chunk", F.when(F.col("large"), _chunk("t", chunk_seconds)).otherwise(0))
        .select("device", "chunk", "t", F.inline(each))
        # A chunk is never null. Saying so lets both uses of the values share one parse and shuffle.
        .where(F.col("value").isNotNull() & F.col("chunk").isNotNull())
        .repartition(tasks, *chunk)
        .distinct()
    )
    # Values are counted from the mean of their series, which keeps sums small and exact enough.
    whole = Window.partitionBy(*series)
    earlier = whole.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    off = F.col("n_own") * (F.col("mean_own") - F.col("mean"))
    chunks = (
        values.groupBy(*chunk)
        .agg(F.count("*").alias("n_own"), F.avg("value").alias("mean_own"), F.var_pop("value").alias("variance"), F.min("value").alias("low"), F.max("value").alias("high"))
        .repartition(tasks, *series)
        .withColumn("n_all", F.sum("n_own").over(whole))
        .withColumn("mean", F.sum(F.col("n_own") * F.col("mean_own")).over(whole) / F.col("n_all"))
        .select(
            *chunk,
            "n_all",
            "mean",
            F.sum(F.col("n_own") * F.col("variance") + off * (F.col("mean_own") - F.col("mean"))).over(whole).alias("squares_all"),
            F.coalesce(F.sum("n_own").over(earlier), F.lit(0)).alias("n_earlier"),
            F.coalesce(F.sum(off).over(earlier), F.lit(0.0)).alias("off_earlier"),
            (F.min("low").over(whole) < F.max("high").over(whole)).alias("varies"),
        )
        .where(F.col("varies") & (F.col("n_all") >= 2 * least))
        .drop("varies")
    )
    # Sums before a moment: those of whole earlier chunks, and those before it in its own.
    in_chunk = Window.partitionBy(*chunk).orderBy("t")
    before = in_chunk.rangeBetween(Window.unboundedPreceding, -1)
    splits = (
        # A task has few chunks, so they are looked up. A merge join would put the values in order twice.
        values.join(chunks.hint("shuffle_hash"), chunk)
        .withColumn("n", F.col("n_earlier") + F.count("*").over(before))
        .withColumn("off", F.col("off_earlier") + F.coalesce(F.sum(F.col("value") - F.col("mean")).over(before), F.lit(0.0)))
        .where((F.col("n") >= least) & (F.col("n_all") - F.col("n") >= least))
        .withColumn("explained", F.try_divide(F.col("off") * F.col("off") * F.col("n_all"), F.col("n") * (F.col("n_all") - F.col("n")) * F.col("squares_all")))
    )
    # The earliest of the nearly best splits explains more than any before it, in its chunk as well.
    nearly = lambda window: F.col("explained") >= F.max("explained").over(window) - 1e-9
    so_far = F.max("explained").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1))
    leading = (
        splits.select(*series, "t", "n", "off", "n_all", "mean", "explained", nearly(Window.partitionBy(*chunk)).alias("near"), so_far.alias("so_far"))
        .where(F.col("near") & (F.col("so_far").isNull() | (F.col("explained") > F.col("so_far"))))
        .repartition(tasks, *series)
    )
    first = (
        leading.withColumn("near", nearly(whole))
        .where("near")
        .groupBy(*series)
        .agg(F.min(F.struct("t", "n", "off", "n_all", "mean", "explained")).alias("s"))
    )
    return first.select(
        *series,
        F.timestamp_micros("s.t").alias("shifted_at"),
        (F.col("s.mean") + F.col("s.off") / F.col("s.n")).alias("mean_before"),
        (F.col("s.mean") - F.col("s.off") / (F.col("s.n_all") - F.col("s.n"))).alias("mean_after"),
        F.col("s.explained").alias("explained"),
    )
