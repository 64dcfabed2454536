"""Erasing shoppers from stored tables, and answering requests for averages."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from nimbus.operators import erasure
from nimbus.plans import tables
from nimbus.streaming import requests

STORED = ("shoppers", "crm_touches", "purchases", "attribution")


def test_erased_users_leave_no_trace(spark, sf0001, scratch):
    purchases = spark.read.parquet(f"{sf0001}/purchases.parquet")
    buyers = sorted(r[0] for r in purchases.where("user_id is not null").select("user_id").distinct().collect())
    erased = buyers[::3]
    users = spark.createDataFrame([(u,) for u in [*erased, erased[0], None]], "user_id bigint")
    report = {r["table_name"]: r for r in tables.erase_shopper_data(spark, sf0001, users, scratch).collect()}
    assert report["purchases"]["anonymised"] == purchases.where(F.col("user_id").isin(erased)).count() > 0
    stored = erasure.TableSet(spark, scratch)
    for name in STORED:
        assert stored.read(name).where(F.col("user_id").isin(erased)).isEmpty()
        assert len(list(Path(scratch, name).iterdir())) == 1, "older files are gone"
    rest = [c for c in purchases.columns if c != "user_id"]
    assert stored.read("purchases").select(rest).exceptAll(purchases.select(rest)).isEmpty()
    again = erasure.erase_users(stored, users, personal=("shoppers", "crm_touches"), sales=("purchases",))
    assert again.where("deleted > 0 or anonymised > 0").isEmpty()


def test_interrupted_replacement_leaves_the_tables_whole(spark, scratch):
    stored = erasure.TableSet(spark, scratch)
    stored.replace({"a": spark.range(3), "b": spark.range(4)})
    broken = spark.range(2).select(F.raise_error(F.lit("interrupted")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="interrupted"):
        stored.replace({"a": spark.range(9), "b": broken})
    assert (stored.read("a").count(), stored.read("b").count()) == (3, 4)


def test_requests_are_answered_once_in_any_order(spark, scratch):
    day = 86_400
    made = [("a", 0, 1.0), ("a", day, 2.0), ("a", day - 1, None), ("a", 6 * day, 4.0), ("b", 0, 5.0), (None, 0, 6.0), ("a", -5, 7.0)]
    lines = [(f"{10 * day - age},{device or ''},{'' if temp is None else temp},50,1000", 10 * day) for device, age, temp in made]
    records = spark.createDataFrame(lines, "line string, at bigint").select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.col("line").cast("binary").alias("value"), F.timestamp_seconds("at").alias("timestamp"),
    )
    requests.store_readings(records, f"{scratch}/readings")
    expected = {("a", 1): (2, 1.0), ("a", 2): (3, 1.5), ("a", 7): (4, 7 / 3), ("b", 7): (1, 5.0), ("c", 1): (0, None)}
    deliveries = [[("a", 7), ("c", 1)], [("a", 7), ("a", 1), ("b", 7)], [("a", 2), ("c", 1)]]
    for delivery in deliveries:
        spark.createDataFrame(delivery, requests.REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/requests")
        found = requests.answer_requests(spark, f"{scratch}/readings", f"{scratch}/requests", f"{scratch}/job")
    rows = [((r["device"], r["days"]), (r["readings"], r["temp"])) for r in found.collect()]
    assert len(rows) == len(expected) and {k: pytest.approx(v) for k, v in expected.items()} == dict(rows)
