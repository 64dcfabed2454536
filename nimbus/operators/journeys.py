"""Sharing purchases among all channels on the way to them, by what would be lost without each.

A user's touches between two purchases are a journey. It converts if the purchase after it follows
its last touch soon enough. The steps of all journeys (from start to channel to channel, and on to
conversion or loss) give the chance of a conversion, and how much of it is lost if every step into
a channel leads to loss.

Journeys are never collected: a touch belongs to the journey whose number is that of the user's
purchases before it, and steps are counted as pairs of neighbouring touches, within chunks of time
and then across their borders.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.operators.attribution import DEFAULT_WINDOW_DAYS, current_purchases, touches_once, window_micros
from nimbus.operators.message_effects import events_before

CHUNK_MICROS = 3_600_000_000
START, CONVERSION, LOSS = "start", "conversion", "loss"


def numbered_touches(touches: DataFrame, purchases: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Touches with the number of their ``journey``, and when (``bought``) the purchase after each journey was made."""
    channels = messages.where("channel is not null").select("message_id", "channel")
    times = F.unix_micros("touched_at").alias("t")
    steps = touches_once(touches).join(channels, "message_id").select("user_id", times, "touch_id", "channel")
    lines = current_purchases(purchases).where("user_id is not null").select("user_id", F.unix_micros("purchased_at").alias("t")).distinct()
    journeys = events_before(steps, lines).withColumnRenamed("before", "journey")
    ends = events_before(lines, lines).select("user_id", F.col("before").alias("journey"), F.col("t").alias("bought"))
    return journeys, ends


def step_counts(journeys: DataFrame, ends: DataFrame, width: int, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """How often each step (``state``, ``next``) was taken."""
    journey = ["user_id", "journey"]
    touch = F.struct("t", "touch_id", "channel")
    rows = journeys.select(*journey, F.floor(F.col("t") / chunk_micros).alias("chunk"), touch.alias("touch"))
    in_chunk = Window.partitionBy(*journey, "chunk").orderBy("touch")
    within = rows.select(F.col("touch.channel").alias("state"), F.lead("touch.channel").over(in_chunk).alias("next"))
    chunks = rows.groupBy(*journey, "chunk").agg(F.min("touch").alias("first"), F.max("touch").alias("last"))
    across = chunks.select(F.col("last.channel").alias("state"), F.lead("first.channel").over(Window.partitionBy(*journey).orderBy("chunk")).alias("next"))
    whole = chunks.groupBy(*journey).agg(F.min("first").alias("first"), F.max("last").alias("last")).join(ends, journey, "left")
    outcome = F.when(F.col("bought") - F.col("last.t") <= width, CONVERSION).otherwise(LOSS)
    begun = whole.select(F.lit(START).alias("state"), F.col("first.channel").alias("next"))
    ended = whole.select(F.col("last.channel").alias("state"), outcome.alias("next"))
    counted = [part.where("next is not null").groupBy("state", "next").count() for part in (within, across)]
    # A channel may be called like a state; the mark keeps them apart.
    marked = lambda part, state, next_: part.select(F.lit(state).alias("from"), "state", F.lit(next_).alias("to"), "next", "count")
    return (
        marked(counted[0].union(counted[1]), "channel", "channel")
        .union(marked(begun.groupBy("state", "next").count(), START, "channel"))
        .union(marked(ended.groupBy("state", "next").count(), "channel", "end"))
        .groupBy("from", "state", "to", "next")
        .agg(F.sum("count").alias("count"))
    )


def conversion_chance(start: np.ndarray, steps: np.ndarray, conversion: np.ndarray, without: int | None = None) -> float:
    """The chance of reaching conversion from the start, also if every step into channel ``without`` is lost."""
    stays = np.ones(len(start))
    if without is not None:
        stays[without] = 0
    return float(start * stays @ np.linalg.solve(np.eye(len(start)) - steps * stays, conversion))


def removal_effects(touches: DataFrame, purchases: DataFrame, messages: DataFrame, window_days: float = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Per channel, the journeys with it, the share of conversions lost without it, and the conversions credited to it."""
    spark = touches.sparkSession
    journeys, ends = numbered_touches(touches, purchases, messages)
    journeys = journeys.persist()
    try:
        # What comes back to the driver has a row per channel, or per pair of channels.
        names = sorted(r[0] for r in messages.where("channel is not null").select("channel").distinct().collect())
        held = dict(map(tuple, journeys.select("user_id", "journey", "channel").distinct().groupBy("channel").count().collect()))
        counts = step_counts(journeys, ends, window_micros(window_days)).collect()
    finally:
        journeys.unpersist()
    place = {name: i for i, name in enumerate(names)}
    start, steps, conversion, leaving = np.zeros(len(names)), np.zeros((len(names), len(names))), np.zeros(len(names)), np.zeros(len(names))
    for row in counts:
        if row["from"] == START:
            start[place[row["next"]]] += row["count"]
            continue
        state = place[row["state"]]
        leaving[state] += row["count"]
        if row["to"] == "channel":
            steps[state, place[row["next"]]] += row["count"]
        elif row["next"] == CONVERSION:
            conversion[state] += row["count"]
    converted = conversion.sum()
    leaving = np.maximum(leaving, 1)
    start, steps, conversion = start / max(start.sum(), 1), steps / leaving[:, None], conversion / leaving
    reaches = conversion > 0
    for _ in names:
        reaches = reaches | (steps[:, reaches] > 0).any(axis=1)
    chance = conversion_chance(start, steps, conversion) if converted else 0.0
    effects = [1 - conversion_chance(start, steps, conversion, i) / chance if chance and reaches[i] else 0.0 for i in range(len(names))]
    rows = [
        (name, held.get(name, 0), effect if chance else None, float(converted * effect / sum(effects)) if chance else None)
        for name, effect in zip(names, effects)
    ]
    return spark.createDataFrame(rows, "channel string, journeys bigint, removal_effect double, credited double")
