"""Mixing sources to target weights by fair scheduling of blocks.

The rows of each source are put in a fixed pseudo-random order and cut into blocks. The
mix is a sequence of slots, one block each. Block j (from 0) of a source with weight w is
released at slot floor(j / w) and due by slot ceil((j + 1) / w). Each slot takes, of the
released blocks, the one due first. With weights that add up to 1 every block meets its
deadline, so at any point each source is less than one block away from its share.

Weights are rounded to whole slots of a cycle, by largest remainder, and every source gets at
least one slot. The schedule then repeats, and one cycle is computed, however large the table
is. A cycle has at least ``SOURCE_SLOTS`` slots per source, so that sources with hardly any
weight take at most a hundredth of it from the others.

No row is dropped or repeated. Once the first source has run out, its slots stay empty and
the other sources go on at their weights relative to each other; ``on_target`` marks the
rows before that point. A null source is a source of its own. Sources without a given
weight get the smallest weight. An empty table gives an empty result.

All rows are handled by DataFrame operations. Only the schedule, which needs one number per
source, is computed beforehand. Keys should be unique; rows that share one may trade places. Row numbers come from counts of hash ranges, so
that a source with much of the table isn't sorted in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heappop, heappush

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 64
CYCLE = 1000
SOURCE_SLOTS = 100
#: Rows that are numbered together, on average.
RANGE_ROWS = 5_000


def schedule(quotas: Sequence[int]) -> list[int]:
    """The source of each slot of a cycle, where source i has ``quotas[i]`` blocks and the quotas add up to the cycle."""
    cycle = sum(quotas)
    # The next block of each source: by release while it isn't released, then by the slot it is due.
    waiting = [(0, source, 0) for source in range(len(quotas))]
    due: list[tuple[int, int, int]] = []
    chosen = []
    for slot in range(cycle):
        while waiting and waiting[0][0] <= slot:
            _, source, block = heappop(waiting)
            heappush(due, (-(-cycle * (block + 1) // quotas[source]), source, block))
        _, source, block = heappop(due)
        chosen.append(source)
        if block + 1 < quotas[source]:
            heappush(waiting, (cycle * (block + 1) // quotas[source], source, block + 1))
    return chosen


def source_weights(df: DataFrame, source: str, weights: Mapping[str | None, float] | None, flatness: float, cycle: int) -> DataFrame:
    """One row per source: ``source``, ``rows``, its number ``place``, its blocks per cycle, ``quota``, and the ``cycle``'s slots.

    Without ``weights``, a source weighs its row count to the power ``flatness``: 1 keeps the
    table's own shares, 0 makes all sources equal. Every source has at least one block.
    """
    sizes = df.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("rows"))
    weight = F.pow(F.col("rows").cast("double"), F.lit(flatness))
    if weights is not None:
        given = F.coalesce(*[F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(w))) for name, w in weights.items()], F.lit(0.0))
        weight = F.greatest(given, F.lit(0.0))
    # There are few sources, so these windows are small.
    everything = Window.partitionBy(F.lit(0))
    share = F.col("weight") / F.greatest(F.sum("weight").over(everything), F.lit(1e-300))
    slots = F.greatest(F.lit(cycle), SOURCE_SLOTS * F.count("*").over(everything))
    by_rest = everything.orderBy(F.col("exact") - F.floor("exact"), "source")
    return (
        sizes.withColumn("weight", weight)
        .withColumn("exact", share * slots)
        .withColumn("left_over", slots - F.sum(F.floor("exact")).over(everything))
        .withColumn("rank", F.count("*").over(everything) - F.row_number().over(by_rest))
        .withColumn("quota", F.greatest(F.lit(1), F.floor("exact") + (F.col("rank") < F.col("left_over")).cast("int")).cast("bigint"))
        .withColumn("cycle", F.sum("quota").over(everything))
        .withColumn("place", (F.row_number().over(everything.orderBy("source")) - 1).cast("int"))
        .select("source", "rows", "place", "quota", "cycle")
    )


def mix_sources(
    df: DataFrame,
    source: str,
    key: str,
    weights: Mapping[str | None, float] | None = None,
    flatness: float = 0.7,
    block_rows: int = BLOCK_ROWS,
    cycle: int = CYCLE,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """One row per row of ``df``: ``key``, ``source``, its ``position`` in the mix, its source's ``target_weight``, and ``on_target``.

    Positions are distinct, but skip the slots of sources that have run out. ``cycle`` is the
    least number of slots after which the schedule repeats.
    """
    sources = source_weights(df, source, weights, flatness, cycle)
    quotas = [r["quota"] for r in sources.orderBy("place").select("quota").collect()]  # a row per source
    chosen = df.sparkSession.range(1 if quotas else 0).select(F.posexplode(F.split(F.lit(",".join(map(str, schedule(quotas)))), ",")).alias("slot", "place"))
    slots = chosen.groupBy(F.col("place").cast("int").alias("place")).agg(F.sort_array(F.collect_list(F.col("slot").cast("bigint"))).alias("slots"))
    # The slot that a source would need next when it has run out; the earliest ends the target mix.
    blocks = F.ceil(F.col("rows") / block_rows)
    short = F.when(F.col("rows") % block_rows == 0, blocks).otherwise(blocks - 1)
    place_of = lambda block: F.floor(block / F.col("quota")) * F.col("cycle") + F.element_at("slots", (block % F.col("quota") + 1).cast("int"))
    plan = (
        sources.join(slots, "place")
        .withColumn("until", F.min(place_of(short)).over(Window.partitionBy(F.lit(0))))
        .select(F.col("source").alias("_source"), "quota", "cycle", "slots", "until")
    )
    ranges = max(1, df.count() // range_rows)
    bits = min(32, ranges.bit_length())
    rows = df.select(F.col(key), F.col(source).alias("source"), F.xxhash64(key).alias("_hash")).withColumn(
        "_range", F.shiftrightunsigned("_hash", 64 - bits)
    )
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        rows.groupBy(F.col("source").alias("_source"), "_range")
        .agg(F.count("*").alias("n"))
        .select("_source", F.col("_range").alias("_in"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy("source", "_range").orderBy(F.shiftleft("_hash", bits), key)
    numbered = (
        rows.withColumn("_number", F.row_number().over(within) - 1)
        .join(counts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_in")))
        .select(key, "source", (F.col("_number") + F.col("_before")).alias("_number"))
    )
    return (
        numbered.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))  # a row per source
        .withColumn("_slot", place_of(F.floor(F.col("_number") / block_rows)))
        .select(
            key,
            "source",
            (F.col("_slot") * block_rows + F.col("_number") % block_rows).alias("position"),
            (F.col("quota") / F.col("cycle")).alias("target_weight"),
            (F.col("_slot") < F.col("until")).alias("on_target"),
        )
    )
