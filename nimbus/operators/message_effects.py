"""What campaign messages change: how soon purchases follow, and how many more there are than before.

A message reaches a user at the time of its first touch of that user, whatever its kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.operators.attribution import (
    DEFAULT_WINDOW_DAYS,
    current_purchases,
    latest_touch_before,
    nearest_purchase,
    next_event,
    promoted_products,
    touches_once,
    window_micros,
)
from nimbus.operators.quantiles import exact_quantiles

LAG_PERCENTS = (50, 75, 90, 95, 99)
HOUR_MICROS = 3_600_000_000


def lag_distribution(touches: DataFrame, purchases: DataFrame, messages: DataFrame, window_days: float = 30) -> DataFrame:
    """Per channel, exact quantiles of the hours from the crediting touch to the purchase."""
    channels = messages.select("message_id", "channel")
    lags = latest_touch_before(touches, purchases, messages, window_days).join(channels, "message_id")
    names = {f"p{q}_hours": q for q in LAG_PERCENTS}
    found = exact_quantiles(lags, ["channel"], "lag_us", names)
    return (
        channels.select("channel")
        .distinct()
        .join(found, "channel", "left")
        .select("channel", F.coalesce("n", F.lit(0)).cast("bigint").alias("lines"), *[(F.col(n) / HOUR_MICROS).alias(n) for n in names])
    )


def _reached(touches: DataFrame) -> DataFrame:
    """When each message first reached each user: ``message_id``, ``user_id`` and ``t`` in microseconds."""
    return touches.groupBy("message_id", "user_id").agg(F.min(F.unix_micros("touched_at")).alias("t"))


def purchase_lift(touches: DataFrame, purchases: DataFrame, messages: DataFrame, window_days: float = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Per message, the recipients who bought a promoted product in the window before it and in the one after it.

    Recipients are the users for whom the purchases cover both windows. Each recipient and
    promoted product is looked up twice, for the next purchase from the start of each window.
    """
    width = window_micros(window_days)
    lines = current_purchases(purchases).where(F.col("user_id").isNotNull())
    # Two numbers come back to the driver.
    first, last = lines.agg(F.min(F.unix_micros("purchased_at")), F.max(F.unix_micros("purchased_at"))).first()
    covered = (F.col("t") - width >= F.lit(first).cast("bigint")) & (F.col("t") + width <= F.lit(last).cast("bigint"))
    recipients = _reached(touches.join(messages.select("message_id"), "message_id", "left_semi")).where(covered)
    periods = F.array(F.struct(F.lit("before").alias("period"), (F.col("t") - width).alias("from")), F.struct(F.lit("after").alias("period"), F.col("t").alias("from")))
    probes = (
        recipients.join(promoted_products(messages), "message_id")
        .select("message_id", "user_id", "product_id", F.explode(periods).alias("p"))
        .select("message_id", "user_id", "product_id", "p.period", F.col("p.from").alias("from"))
    )
    bought = nearest_purchase(probes, lines, width).where(F.col("bought") < F.col("from") + width)
    buyer = lambda period: F.count_distinct(F.when(F.col("period") == period, F.col("user_id")))
    buyers = bought.groupBy("message_id").agg(buyer("before").alias("buyers_before"), buyer("after").alias("buyers_after"))
    sizes = recipients.groupBy("message_id").agg(F.count("*").alias("recipients"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("recipients", "buyers_before", "buyers_after")]
    return (
        messages.select("message_id")
        .join(sizes, "message_id", "left")
        .join(buyers, "message_id", "left")
        .select("message_id", *counts)
        .withColumn("lift", F.try_divide((F.col("buyers_after") - F.col("buyers_before")).cast("double"), F.col("recipients").cast("double")))
    )


def suggested_products(
    touches: DataFrame,
    purchases: DataFrame,
    messages: DataFrame,
    window_days: float = DEFAULT_WINDOW_DAYS,
    least_buyers: int = 3,
    least_lift: float = 2.0,
) -> DataFrame:
    """Products that a message's recipients bought unusually often in the window after it.

    ``lift`` compares the product's share of the message's active recipients with its share
    of all buyers. Time is cut into buckets of the window's width. Of a user's purchases of one
    product in a bucket, the last tells whether one follows a message in the same bucket, and the
    first whether one is soon enough after a message in the bucket before. So messages meet one
    row per product, however often their user buys it.
    """
    width = window_micros(window_days)
    lines = (
        current_purchases(purchases)
        .where(F.col("user_id").isNotNull())
        .select("user_id", "product_id", F.unix_micros("purchased_at").alias("bought"))
    )
    reached = _reached(touches.join(messages.select("message_id"), "message_id", "left_semi")).withColumn("bucket", F.floor(F.col("t") / width))
    by_bucket = (
        lines.groupBy("user_id", "product_id", F.floor(F.col("bought") / width).alias("bought_in"))
        .agg(F.min("bought").alias("first"), F.max("bought").alias("last"))
        .withColumn("bucket", F.explode(F.array("bought_in", F.col("bought_in") - 1)))
    )
    in_time = F.when(F.col("bucket") == F.col("bought_in"), F.col("last") >= F.col("t")).otherwise(F.col("first") <= F.col("t") + width)
    following = by_bucket.join(reached, ["user_id", "bucket"]).where(in_time).select("message_id", "user_id", "product_id").distinct()
    active = following.groupBy("message_id").agg(F.count_distinct("user_id").alias("active"))
    buyers = following.groupBy("message_id", "product_id").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= least_buyers)
    usual = lines.groupBy("product_id").agg(F.count_distinct("user_id").alias("usual"))
    everyone = lines.agg(F.count_distinct("user_id")).first()[0]  # one number
    # Whole numbers up to the one division, so that a lift just at the limit counts.
    lift = (F.col("buyers") * F.lit(everyone)).cast("double") / (F.col("active") * F.col("usual")).cast("double")
    mapped = promoted_products(messages).withColumn("mapped", F.lit(True))
    return (
        buyers.join(active, "message_id")
        .join(usual, "product_id")
        .withColumn("lift", lift)
        .where(F.col("lift") >= least_lift)
        .join(mapped, ["message_id", "product_id"], "left")
        .select("message_id", "product_id", "active", "buyers", "lift", F.coalesce("mapped", F.lit(False)).alias("mapped"))
    )


def events_before(probes: DataFrame, events: DataFrame, chunk_micros: int = HOUR_MICROS) -> DataFrame:
    """``probes`` (``user_id``, time ``t`` and other columns) with ``before``: the user's events before that time.

    Events are put in order within chunks of time, and whole chunks are counted once, so a user
    with much of the data is spread over many tasks.
    """
    probe = F.struct(*probes.columns)
    rows = (
        probes.select("user_id", "t", F.lit(0).alias("event"), probe.alias("probe"))
        .unionByName(events.select("user_id", "t", F.lit(1).alias("event")), allowMissingColumns=True)
        .withColumn("chunk", F.floor(F.col("t") / chunk_micros))
    )
    earlier_chunks = Window.partitionBy("user_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("user_id", "chunk").agg(F.sum("event").alias("n")).withColumn("in_earlier", F.coalesce(F.sum("n").over(earlier_chunks), F.lit(0)))
    in_chunk = Window.partitionBy("user_id", "chunk").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    counted = rows.withColumn("in_own", F.coalesce(F.sum("event").over(in_chunk), F.lit(0))).where("event = 0")
    return counted.join(chunks, ["user_id", "chunk"]).select("probe.*", (F.col("in_earlier") + F.col("in_own")).alias("before"))


def message_fatigue(touches: DataFrame, purchases: DataFrame, messages: DataFrame, window_days: float = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Sends by the number that the user got in the window before, and how many were opened, clicked and followed by a purchase.

    Only sends with a whole window of data on both sides count. Each is looked up once per kind of
    answer and promoted product, for the next one after it.
    """
    width = window_micros(window_days)
    events = touches_once(touches).select("touch_id", "user_id", "message_id", "kind", F.unix_micros("touched_at").alias("t"))
    sends = events.where("kind = 'sent'")
    lines = current_purchases(purchases).where(F.col("user_id").isNotNull())
    # Two numbers come back to the driver.
    first, last = sends.agg(F.min("t")).first()[0], lines.agg(F.max(F.unix_micros("purchased_at"))).first()[0]
    covered = (F.col("t") - width >= F.lit(first).cast("bigint")) & (F.col("t") + width <= F.lit(last).cast("bigint"))
    reported = sends.where(covered).select("touch_id", "user_id", "message_id", "t")

    edges = F.array(F.struct(F.lit(1).alias("sign"), F.col("t")), F.struct(F.lit(-1).alias("sign"), (F.col("t") - width).alias("t")))
    probes = reported.select("touch_id", "user_id", F.inline(edges))
    recent = events_before(probes, sends).select("touch_id", F.lit("recent").alias("what"), (F.col("sign") * F.col("before")).alias("n"))

    after = F.col("t").alias("from")
    kinds = F.explode(F.array(F.lit("opened"), F.lit("clicked")))
    asked = reported.select("touch_id", "user_id", "message_id", after, kinds.alias("what"))
    answers = events.where("kind in ('opened', 'clicked')").select("user_id", "message_id", F.col("kind").alias("what"), F.col("touch_id").alias("id"), "t")
    answered = next_event(asked, answers, ["user_id", "message_id", "what"], width)
    offered = reported.select("touch_id", "user_id", "message_id", after).join(promoted_products(messages), "message_id")
    bought = nearest_purchase(offered, lines, width).withColumn("what", F.lit("bought")).withColumnRenamed("bought", "at")
    followed = [found.where(F.col("at") <= F.col("from") + width).select("touch_id", "what", F.lit(1).alias("n")) for found in (answered, bought)]

    total = lambda what: F.when(F.col("what") == what, F.col("n"))
    columns = ("opened", "clicked", "bought")
    per_send = (
        recent.unionByName(followed[0])
        .unionByName(followed[1])
        .groupBy("touch_id")
        .agg(F.sum(total("recent")).alias("recent_sends"), *[F.coalesce(F.max(total(c)), F.lit(0)).alias(c) for c in columns])
    )
    return per_send.groupBy("recent_sends").agg(F.count("*").alias("sends"), *[F.sum(c).cast("bigint").alias(c) for c in columns])
