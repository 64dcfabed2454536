"""Purchase attribution: crediting purchase lines to campaign message touches.

A touch qualifies for a purchase line of the same user when
``touched_at <= purchased_at <= touched_at + W``; it is a candidate when its message
also promotes the purchased product.

Range joins on a user are the expensive part: one hot user can hold a large share of
all touches and purchases. Instead of pairing every touch with every purchase of a key,
the jobs here sort touches and purchases of a key together and carry the latest (or
earliest) touch forward with a running window - an as-of join. Keys are split into
time buckets of width W, and each touch is copied into the one neighbouring bucket
whose purchases it can reach, so a hot key is spread over many tasks and no task ever
emits touch x purchase pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.timecols import seconds_between, utc_date

DAY_SECONDS = 86_400
DEFAULT_WINDOW_DAYS = 7
CREDIT_COLUMNS = [
    "purchase_id",
    "order_id",
    "user_id",
    "product_id",
    "amount",
    "purchased_at",
    "message_id",
    "touch_id",
    "touched_at",
]
PURCHASE_COLUMNS = [
    "purchase_id",
    "order_id",
    "user_id",
    "product_id",
    "quantity",
    "amount",
    "status",
    "purchased_at",
    "updated_at",
]
TOUCH_COLUMNS = ["touch_id", "message_id", "user_id", "kind", "touched_at", "received_at"]
REVENUE_TYPE = "decimal(22,2)"


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def window_micros(window_days: float) -> int:
    return int(round(window_days * DAY_SECONDS * 1_000_000))


# ---------------------------------------------------------------- cleaning


def touches_once(touches: DataFrame) -> DataFrame:
    """One row per touch_id; redelivered copies are identical."""
    return touches.dropDuplicates(["touch_id"])


def current_purchases(purchases: DataFrame) -> DataFrame:
    """The latest version (largest updated_at) of every purchase line."""
    rest = [c for c in PURCHASE_COLUMNS if c not in ("purchase_id", "updated_at")]
    latest = purchases.groupBy("purchase_id").agg(
        F.max(F.struct("updated_at", *rest)).alias("v")
    )
    return latest.select("purchase_id", *[F.col(f"v.{c}").alias(c) for c in rest], "v.updated_at").select(
        *PURCHASE_COLUMNS
    )


def promoted_products(messages: DataFrame) -> DataFrame:
    """Distinct (message_id, product_id) pairs a message promotes; NULL elements skipped."""
    ids = F.array_distinct(F.filter(F.col("product_ids"), lambda x: x.isNotNull()))
    return messages.select("message_id", F.explode(ids).alias("product_id"))


# ---------------------------------------------------------------- as-of core


def _bucketed_asof(
    touches: DataFrame,
    probes: DataFrame,
    keys: list[str],
    bucket_micros: int,
    earliest: bool,
    touch_fields: list[str],
) -> DataFrame:
    """Attach to each probe the nearest touch of the same key on one side of its time.

    ``touches`` has ``keys``, ``_t`` (micros) and ``touch_fields``; ``probes`` has ``keys``,
    ``_t``, ``_bucket`` and a struct ``_p``. With ``earliest`` False the result is the
    latest touch at or before the probe time (ties to the smaller touch_id); with
    ``earliest`` True the earliest touch at or after it (ties to the smaller touch_id).
    Only touches in the probe's bucket and the one before (or after) are seen.
    """
    shift = 1 if earliest else -1
    own = F.floor(F.col("_t") / F.lit(bucket_micros))
    touch_rows = touches.select(
        *keys,
        F.explode(F.array(own, own - F.lit(shift))).alias("_bucket"),
        "_t",
        F.lit(0).alias("_kind"),
        F.col("touch_id").alias("_tie"),
        F.struct(*touch_fields).alias("_touch"),
        F.lit(None).cast(probes.schema["_p"].dataType).alias("_p"),
    )
    probe_rows = probes.select(
        *keys,
        "_bucket",
        "_t",
        F.lit(1).alias("_kind"),
        F.lit(None).cast("bigint").alias("_tie"),
        F.lit(None).cast(touch_rows.schema["_touch"].dataType).alias("_touch"),
        "_p",
    )
    time_order = F.col("_t").desc() if earliest else F.col("_t").asc()
    w = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(time_order, F.col("_kind").asc(), F.col("_tie").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = touch_rows.unionByName(probe_rows).withColumn(
        "_best", F.last("_touch", ignorenulls=True).over(w)
    )
    return carried.where(F.col("_kind") == 1).select("_p", "_best")


def _touch_products(touches: DataFrame, promoted: DataFrame) -> DataFrame:
    """Touches paired with each product their message promotes."""
    return touches.select("touch_id", "message_id", "user_id", "touched_at").join(
        promoted, "message_id"
    )


_LINE_FIELDS = ("purchase_id", "order_id", "user_id", "product_id", "amount", "purchased_at", "quantity")


def _purchase_probe() -> Column:
    return F.struct(*[F.col(c) for c in _LINE_FIELDS])


def credit(
    touches: DataFrame,
    purchases: DataFrame,
    messages: DataFrame,
    window_days: float = DEFAULT_WINDOW_DAYS,
    model: str = "last",
    with_quantity: bool = False,
) -> DataFrame:
    """Credited purchase lines under last- or first-touch attribution.

    ``touches`` and ``purchases`` are the raw tables. Repeated touches don't change which is
    nearest, and only the latest version of a purchase line counts. One row
    per purchase line with a candidate touch, with the line and the chosen touch (and
    the line's ``quantity`` when asked).
    """
    if model not in ("last", "first"):
        raise ValueError("model must be 'last' or 'first'")
    w_us = window_micros(window_days)
    bucket = max(w_us, 1_000_000)
    tp = _touch_products(touches, promoted_products(messages)).withColumn(
        "_t", _micros(F.col("touched_at"))
    )
    lines = current_purchases(purchases).where(F.col("user_id").isNotNull())
    p_us = _micros(F.col("purchased_at"))
    probe_t = p_us if model == "last" else p_us - F.lit(w_us)
    probes = lines.select(
        "user_id",
        "product_id",
        probe_t.alias("_t"),
        F.floor(probe_t / F.lit(bucket)).alias("_bucket"),
        _purchase_probe().alias("_p"),
    )
    matched = _bucketed_asof(
        tp,
        probes,
        ["user_id", "product_id"],
        bucket,
        earliest=(model == "first"),
        touch_fields=["touched_at", "touch_id", "message_id"],
    )
    if model == "last":
        ok = _micros(F.col("_best.touched_at")) >= _micros(F.col("_p.purchased_at")) - F.lit(w_us)
    else:
        ok = F.col("_best.touched_at") <= F.col("_p.purchased_at")
    return matched.where(F.col("_best").isNotNull() & ok).select(
        *[F.col(f"_p.{c}").alias(c) for c in ("purchase_id", "order_id", "user_id", "product_id", "amount", "purchased_at")],
        F.col("_best.message_id").alias("message_id"),
        F.col("_best.touch_id").alias("touch_id"),
        F.col("_best.touched_at").alias("touched_at"),
        *([F.col("_p.quantity").alias("quantity")] if with_quantity else []),
    )


def next_event(probes: DataFrame, events: DataFrame, keys: list[str], width_micros: int) -> DataFrame:
    """The first event with the same ``keys`` at or after each probe's time.

    ``events`` has ``keys``, ``id`` and the time ``t`` in microseconds; ``probes`` has ``keys``, the time
    ``from`` and any other columns. All of these are returned, with the event's time as ``at``. Probes
    without an event are left out. Every event up to ``width_micros`` later is found; later ones may be.
    """
    bucket = max(width_micros, 1_000_000)
    timed = probes.select(
        *keys,
        F.col("from").alias("_t"),
        F.floor(F.col("from") / F.lit(bucket)).alias("_bucket"),
        F.struct(*probes.columns).alias("_p"),
    )
    found = _bucketed_asof(events.select(*keys, F.col("id").alias("touch_id"), F.col("t").alias("_t")), timed, keys, bucket, earliest=True, touch_fields=["_t"])
    return found.where(F.col("_best").isNotNull()).select("_p.*", F.col("_best._t").alias("at"))


def nearest_purchase(probes: DataFrame, lines: DataFrame, width_micros: int) -> DataFrame:
    """The user's first purchase of the product at or after each probe's time, as ``bought`` (see ``next_event``)."""
    events = lines.select("user_id", "product_id", F.col("purchase_id").alias("id"), _micros(F.col("purchased_at")).alias("t"))
    return next_event(probes, events, ["user_id", "product_id"], width_micros).withColumnRenamed("at", "bought")


def latest_touch_before(touches: DataFrame, purchases: DataFrame, messages: DataFrame, horizon_days: float) -> DataFrame:
    """For every purchase line, the latest candidate touch at or before it, if within the horizon.

    The latest touch at or before a purchase does not depend on the window, so one pass
    answers last-touch attribution for every window up to ``horizon_days``; adds
    ``lag_us`` (purchase time minus touch time).
    """
    credited = credit(touches, purchases, messages, horizon_days, "last")
    return credited.withColumn("lag_us", _micros(F.col("purchased_at")) - _micros(F.col("touched_at")))


def window_sweep(
    touches: DataFrame,
    purchases: DataFrame,
    messages: DataFrame,
    windows_days: tuple[int, ...] = (1, 3, 7, 14, 30),
) -> DataFrame:
    """Last-touch totals for several windows from one as-of pass at the largest window."""
    best = latest_touch_before(touches, purchases, messages, max(windows_days))
    per_window = best.select(
        "message_id", "amount", "lag_us", F.explode(F.array(*[F.lit(int(w)) for w in windows_days])).alias("window_days")
    ).where(F.col("lag_us") <= F.col("window_days").cast("bigint") * F.lit(DAY_SECONDS * 1_000_000))
    totals = per_window.groupBy("window_days").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("message_id").alias("messages"),
        F.sum("amount").cast(REVENUE_TYPE).alias("revenue"),
    )
    all_windows = per_window.sparkSession.createDataFrame([(int(w),) for w in windows_days], "window_days int")
    return all_windows.join(totals, "window_days", "left").select(
        "window_days",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("revenue", F.lit(0).cast(REVENUE_TYPE)).alias("revenue"),
    )


def purchasers_within_window(
    touches: DataFrame, purchases: DataFrame, window_days: float = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Purchase lines with at least one touch by the buyer in the window, with the count.

    The count in [p - W, p] is a difference of two running counts of touches in the
    (user, bucket) partition: at the purchase (touches at equal time included) and just
    before p - W (touches at equal time excluded).
    """
    w_us = window_micros(window_days)
    bucket = max(w_us, 1_000_000)
    t = touches_once(touches).select("user_id", _micros(F.col("touched_at")).alias("_t"))
    own = F.floor(F.col("_t") / F.lit(bucket))
    touch_rows = t.select(
        "user_id",
        F.explode(F.array(own, own + F.lit(1))).alias("_bucket"),
        "_t",
        F.lit(0).alias("_kind"),
        F.lit(None).cast("bigint").alias("purchase_id"),
        F.lit(None).cast("timestamp").alias("purchased_at"),
    )
    lines = current_purchases(purchases).where(F.col("user_id").isNotNull())
    p_us = _micros(F.col("purchased_at"))
    probe = lines.select(
        "user_id",
        F.floor(p_us / F.lit(bucket)).alias("_bucket"),
        F.explode(
            F.array(
                F.struct((p_us - F.lit(w_us)).alias("_t"), F.lit(-1).alias("_kind")),
                F.struct(p_us.alias("_t"), F.lit(1).alias("_kind")),
            )
        ).alias("_probe"),
        "purchase_id",
        "purchased_at",
    ).select("user_id", "_bucket", "_probe._t", "_probe._kind", "purchase_id", "purchased_at")
    w = (
        Window.partitionBy("user_id", "_bucket")
        .orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = touch_rows.unionByName(probe).withColumn(
        "_n", F.sum(F.when(F.col("_kind") == 0, 1).otherwise(0)).over(w)
    )
    per_line = (
        counted.where(F.col("_kind") != 0)
        .groupBy("purchase_id", "user_id", "purchased_at")
        .agg(F.sum(F.when(F.col("_kind") == 1, F.col("_n")).otherwise(-F.col("_n"))).alias("touches"))
    )
    return per_line.where(F.col("touches") > 0).select(
        "purchase_id", "user_id", "purchased_at", F.col("touches").cast("bigint")
    )


# ---------------------------------------------------------------- reports


def channel_combinations(
    touches: DataFrame, purchases: DataFrame, messages: DataFrame, window_days: float = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Lines, buyers and revenue per combination of channels that reached the buyer in the window.

    A channel reached a buyer if its latest touch before the purchase is in the window, so
    each line is looked up once per channel, however many touches there are.
    """
    w_us = window_micros(window_days)
    bucket = max(w_us, 1_000_000)
    by_channel = messages.where(F.col("channel").isNotNull()).select("message_id", "channel")
    channels = sorted(r["channel"] for r in by_channel.select("channel").distinct().collect())  # a handful
    reached = touches.join(by_channel, "message_id").withColumn("_t", _micros(F.col("touched_at")))
    lines = current_purchases(purchases).where(F.col("user_id").isNotNull()).withColumn("_t", _micros(F.col("purchased_at")))
    each = F.array(*[F.lit(c) for c in channels or [""]])
    line = F.struct("purchase_id", "user_id", "amount", F.col("_t").alias("bought"), "channel")
    probes = lines.withColumn("channel", F.explode(each)).select(
        "user_id", "channel", "_t", F.floor(F.col("_t") / F.lit(bucket)).alias("_bucket"), line.alias("_p")
    )
    nearest = _bucketed_asof(reached, probes, ["user_id", "channel"], bucket, earliest=False, touch_fields=["_t"])
    hit = F.when(F.col("_best._t") >= F.col("_p.bought") - F.lit(w_us), F.col("_p.channel"))
    per_line = nearest.groupBy("_p.purchase_id", "_p.user_id", "_p.amount").agg(F.sort_array(F.collect_set(hit)).alias("channels"))
    return per_line.groupBy("channels").agg(
        F.count("*").alias("lines"), F.count_distinct("user_id").alias("buyers"), F.sum("amount").cast(REVENUE_TYPE).alias("revenue")
    )


def _zero(c: str, dtype: str = "bigint") -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(dtype).alias(c)


def message_report(credited: DataFrame, messages: DataFrame) -> DataFrame:
    """Per message: credited lines, orders, buyers and revenue (zeros when none)."""
    per_msg = credited.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("amount").cast(REVENUE_TYPE).alias("revenue"),
    )
    return messages.select("message_id", "channel").join(per_msg, "message_id", "left").select(
        "message_id",
        "channel",
        _zero("lines"),
        _zero("orders"),
        _zero("buyers"),
        F.coalesce("revenue", F.lit(0).cast(REVENUE_TYPE)).alias("revenue"),
    )


def product_report(credited: DataFrame) -> DataFrame:
    """Per credited product: lines, units, revenue and distinct crediting messages.

    Expects credited lines with their ``quantity``.
    """
    return credited.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("amount").cast(REVENUE_TYPE).alias("revenue"),
        F.count_distinct("message_id").alias("messages"),
    )


def order_report(credited: DataFrame, purchases: DataFrame) -> DataFrame:
    """Orders with at least one credited line: totals, credited part and crediting messages."""
    credited_orders = credited.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("credited_lines"),
        F.sum("amount").cast(REVENUE_TYPE).alias("credited_amount"),
        F.array_sort(F.collect_set("message_id")).alias("messages"),
    )
    all_lines = current_purchases(purchases).join(
        credited_orders.select("order_id"), "order_id", "left_semi"
    )
    totals = all_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.sum("amount").cast(REVENUE_TYPE).alias("order_amount"),
    )
    return totals.join(credited_orders, "order_id").select(
        "order_id", "total_lines", "order_amount", "credited_lines", "credited_amount", "messages"
    )


def channel_report(credited: DataFrame, messages: DataFrame) -> DataFrame:
    """Per channel: messages, messages with credit, credited lines and revenue."""
    per_msg = credited.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue")
    )
    joined = messages.select("message_id", "channel").join(per_msg, "message_id", "left")
    return joined.groupBy("channel").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("lines").alias("credited_messages"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
    )


def normalized_country(country: Column) -> Column:
    return F.upper(F.regexp_replace(country, r"(?U)^\s+|\s+$", ""))


def country_report(credited: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Credited buyers, lines and revenue per (trimmed, upper-cased) shopper country."""
    countries = shoppers.select("user_id", normalized_country(F.col("country")).alias("country"))
    joined = credited.join(countries, "user_id", "left")
    return joined.groupBy("country").agg(
        F.count_distinct("user_id").alias("buyers"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast(REVENUE_TYPE).alias("revenue"),
    )


def funnel(
    touches: DataFrame,
    purchases: DataFrame,
    messages: DataFrame,
    window_days: float = DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Per message: distinct users sent, opened, clicked, and buyers of a promoted product.

    A buyer bought a product the message promotes within W after some touch of that
    message. Each touch is paired with the few products of its message, and the buyer's next
    purchase of each is looked up; how many messages promote a product doesn't matter.
    """
    w_us = window_micros(window_days)
    kinds = touches.groupBy("message_id").agg(
        *[F.count_distinct(F.when(F.col("kind") == k, F.col("user_id"))).alias(k) for k in ("sent", "opened", "clicked")]
    )
    lines = current_purchases(purchases).where(F.col("user_id").isNotNull())
    probes = touches.select("message_id", "user_id", _micros(F.col("touched_at")).alias("from")).join(
        promoted_products(messages), "message_id"
    )
    bought = nearest_purchase(probes, lines, w_us).where(F.col("bought") <= F.col("from") + F.lit(w_us))
    buyers = bought.groupBy("message_id").agg(F.count_distinct("user_id").alias("buyers"))
    return (
        messages.select("message_id")
        .join(kinds, "message_id", "left")
        .join(buyers, "message_id", "left")
        .select("message_id", _zero("sent"), _zero("opened"), _zero("clicked"), _zero("buyers"))
    )


def mapping_validation(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Per message: entries, distinct products, repeats, unknown and inactive products."""
    clean = F.filter(F.col("product_ids"), lambda x: x.isNotNull())
    base = messages.select(
        "message_id",
        F.coalesce(F.size(clean), F.lit(0)).cast("int").alias("entries"),
        F.coalesce(F.size(F.array_distinct(clean)), F.lit(0)).cast("int").alias("distinct_products"),
    )
    catalog = products.select("product_id", "active")
    checked = promoted_products(messages).join(catalog, "product_id", "left")
    per_msg = checked.groupBy("message_id").agg(
        F.count_if(F.col("active").isNull()).alias("unknown"),
        F.count_if(F.col("active") == F.lit(False)).alias("inactive"),
    )
    joined = base.join(per_msg, "message_id", "left")
    return joined.select(
        "message_id",
        "entries",
        "distinct_products",
        (F.col("entries") - F.col("distinct_products")).cast("int").alias("repeated"),
        _zero("unknown", "int"),
        _zero("inactive", "int"),
        (F.col("distinct_products") == 0).alias("unmapped"),
    )


def product_map(messages: DataFrame, products: DataFrame) -> DataFrame:
    """(message_id, product_id) pairs with ``known`` telling whether the catalog has it."""
    known = products.select("product_id").distinct().withColumn("known", F.lit(True))
    return promoted_products(messages).join(known, "product_id", "left").select(
        "message_id", "product_id", F.coalesce("known", F.lit(False)).alias("known")
    )


def ingest_lag(touches: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per UTC day of touched_at and kind: touches, late arrivals and the largest lag."""
    once = touches_once(touches)
    lag = seconds_between(F.col("received_at"), F.col("touched_at"))
    return once.groupBy(utc_date(F.col("touched_at")).alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("touches"),
        F.count_if(lag > F.lit(late_seconds)).alias("late"),
        F.max(lag).alias("max_lag_seconds"),
    )


def approx_reach(touches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users touched per message."""
    return touches.groupBy("message_id").agg(F.approx_count_distinct("user_id", rsd).alias("reach"))


def model_comparison(
    touches: DataFrame, purchases: DataFrame, messages: DataFrame, window_days: float = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Per message: lines and revenue credited under last-touch and under first-touch."""

    def per_message(model: str) -> DataFrame:
        credited = credit(touches, purchases, messages, window_days, model)
        return credited.groupBy("message_id").agg(
            F.count(F.lit(1)).alias(f"{model}_lines"), F.sum("amount").cast(REVENUE_TYPE).alias(f"{model}_revenue")
        )

    joined = (
        messages.select("message_id", "channel")
        .join(per_message("last"), "message_id", "left")
        .join(per_message("first"), "message_id", "left")
    )
    zero = F.lit(0).cast(REVENUE_TYPE)
    return joined.select(
        "message_id",
        "channel",
        _zero("last_lines"),
        F.coalesce("last_revenue", zero).alias("last_revenue"),
        _zero("first_lines"),
        F.coalesce("first_revenue", zero).alias("first_revenue"),
    )
