"""How credited revenue still changes while late touches and newer versions of purchases arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.timecols import MICROS_PER_DAY
from nimbus.operators.attribution import DEFAULT_WINDOW_DAYS, REVENUE_TYPE, current_purchases, promoted_products, window_micros

DAYS_WAITED = (0, 1, 2, 3, 7)


def settling_report(
    touches: DataFrame,
    purchases: DataFrame,
    messages: DataFrame,
    days_waited: tuple[int, ...] = DAYS_WAITED,
    window_days: float = DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Per purchase date and number of days waited, the lines and revenue credited then, and the final revenue.

    A report on date ``d`` after ``n`` days knows what had arrived by the end of ``d + n``. So a touch that
    arrived on date ``a`` counts for purchases from date ``a - n`` on. In order of the time from which
    touches count, a purchase is credited if the latest touch until then is in its window; touches are
    never paired with purchases.
    """
    width = window_micros(window_days)
    day = lambda t: F.floor(F.col(t) / MICROS_PER_DAY)
    # A null stands for having waited for all that ever arrives.
    waits = F.explode(F.array(*map(F.lit, days_waited), F.lit(None).cast("int"))).alias("n")
    key = ["user_id", "product_id", "n", "bucket"]

    offers = touches.join(promoted_products(messages), "message_id").select(
        "user_id", "product_id", F.unix_micros("touched_at").alias("touched"), F.unix_micros("received_at").alias("received"), waits
    )
    counts_from = F.greatest("touched", (day("received") - F.col("n")) * MICROS_PER_DAY)  # greatest() passes over nulls
    bucket = F.floor(F.col("t") / width)
    touched = offers.select("user_id", "product_id", "n", counts_from.alias("t"), "touched").withColumn("bucket", F.explode(F.array(bucket, bucket + 1)))

    versions = purchases.select(
        "purchase_id", "user_id", "product_id", "amount", F.unix_micros("purchased_at").alias("t"), F.unix_micros("updated_at").alias("updated")
    ).dropDuplicates(["purchase_id", "updated"])
    replaced = F.lead("updated").over(Window.partitionBy("purchase_id").orderBy("updated"))
    until = (day("t") + F.col("n") + 1) * MICROS_PER_DAY
    newest_then = F.when(F.col("n").isNull(), F.col("replaced").isNull()).otherwise(
        (F.col("updated") < until) & (F.col("replaced").isNull() | (F.col("replaced") >= until))
    )
    lines = versions.withColumn("replaced", replaced).select("*", waits).where(newest_then & F.col("user_id").isNotNull()).withColumn("bucket", bucket)

    in_order = Window.partitionBy(*key).orderBy("t", F.col("purchase_id").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = touched.unionByName(lines.select(*key, "t", "purchase_id", "amount"), allowMissingColumns=True)
    credited = rows.withColumn("latest", F.max("touched").over(in_order)).where(F.col("purchase_id").isNotNull() & (F.col("latest") >= F.col("t") - width))
    sums = credited.groupBy(day("t").alias("d"), "n").agg(F.count("*").alias("lines"), F.sum("amount").alias("revenue"))

    # One number comes back to the driver.
    newest = touches.agg(F.unix_micros(F.max("received_at"))).first()[0]
    dates = current_purchases(purchases).where(F.col("user_id").isNotNull()).select(F.floor(F.unix_micros("purchased_at") / MICROS_PER_DAY).alias("d")).distinct()
    reports = dates.select("d", F.explode(F.array(*map(F.lit, days_waited))).alias("n")).where((F.col("d") + F.col("n") + 1) * MICROS_PER_DAY <= F.lit(newest).cast("bigint"))
    final = sums.where("n is null").select("d", F.col("revenue").alias("final_revenue"))
    money = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(REVENUE_TYPE).alias(c)
    return (
        reports.join(sums.where("n is not null"), ["d", "n"], "left")
        .join(final, "d", "left")
        .select(
            F.date_from_unix_date(F.col("d").cast("int")).alias("purchase_date"),
            F.col("n").alias("days_waited"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            money("revenue"),
            money("final_revenue"),
        )
    )
