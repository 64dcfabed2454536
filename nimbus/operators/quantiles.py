"""Exact quantiles per group for groups of any size.

Spark's exact percentile keeps every distinct value of a group in one task. Here equal
values are counted first and the counts are added up in cells of nearly equal values, whose
number is bounded. Only the cells that hold a wanted rank are then put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cells per factor e: a cell's values differ by at most 0.1%.
CELLS = 1000


def exact_quantiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """One row per group: ``keys``, the number of rows ``n``, and a column for each of ``percents``.

    Of n values in ascending order, the one for percent q is at position ceil(q * n / 100),
    counted from 1. ``value`` holds whole numbers from 0; it and ``keys`` have no nulls.
    """
    counted = df.groupBy(*keys, F.col(value).cast("bigint").alias("_value")).agg(F.count("*").alias("_rows"))
    counted = counted.withColumn("_cell", F.floor(F.log1p("_value") * CELLS))
    group = Window.partitionBy(*keys)
    cells = (
        counted.groupBy(*keys, "_cell")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("n", F.sum("_rows").over(group))
        .withColumn("_upto", F.sum("_rows").over(group.orderBy("_cell")))
    )
    ranks = F.array(*[F.struct(F.lit(name).alias("name"), F.expr(f"({int(q)} * n + 99) div 100").alias("rank")) for name, q in percents.items()])
    inside = F.filter(ranks, lambda r: (r["rank"] <= F.col("_upto")) & (r["rank"] > F.col("_upto") - F.col("_rows")))
    wanted = cells.select(*keys, "_cell", "n", (F.col("_upto") - F.col("_rows")).alias("_before"), inside.alias("_ranks")).where(F.size("_ranks") > 0)
    in_cell = Window.partitionBy(*keys, "_cell").orderBy("_value")
    ordered = counted.join(wanted, [*keys, "_cell"]).withColumn("_upto", F.col("_before") + F.sum("_rows").over(in_cell))
    reached = lambda name: F.exists("_ranks", lambda r: (r["name"] == name) & (r["rank"] <= F.col("_upto")))
    return ordered.groupBy(*keys).agg(F.max("n").alias("n"), *[F.min(F.when(reached(name), F.col("_value"))).alias(name) for name in percents])
