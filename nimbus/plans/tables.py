"""Jobs that create, load and change tables: the keyed people table and the attribution sync."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators import attribution as attr
from nimbus.operators import erasure
from nimbus.session import load_table, new_work_dir
from nimbus.sources import tables as catalog
from nimbus.sources.snapshots import KeyedSnapshot, hash_bucket

PEOPLE_COLUMNS = "id STRING, name STRING, age INT"


def _fresh_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def table_insert(spark: SparkSession, tables_dir: str, table: str | None = None, location: str | None = None) -> DataFrame:
    """Insert every people row's name and age into a keyed table with new UUID ids."""
    name = table or f"nimbus_people.{_fresh_name('people')}"
    where = location or f"{new_work_dir(spark, 'table_insert')}/people"
    catalog.create_table(spark, name, PEOPLE_COLUMNS, where)
    catalog.insert_with_ids(spark, name, load_table(spark, tables_dir, "people").select("name", "age"))
    return catalog.scan(spark, name)


def table_create(spark: SparkSession, tables_dir: str, table: str | None = None, location: str | None = None) -> DataFrame:
    """Create a namespace and a table typed like the history table, if absent; describe it.

    The column types come from the stored ``weather_history`` table. Creating twice is
    harmless; the result lists the column names and types.
    """
    name = table or f"nimbus_history.{_fresh_name('weather')}"
    where = location or f"{new_work_dir(spark, 'table_create')}/weather"
    schema = load_table(spark, tables_dir, "weather_history").schema
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    catalog.create_table(spark, name, ddl, where)
    return catalog.create_table(spark, name, ddl, where)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the people table, exactly as stored."""
    return load_table(spark, tables_dir, "people").select("id", "name", "age")


def table_add_column(
    spark: SparkSession, tables_dir: str, column: str = "email", data_type: str = "STRING"
) -> DataFrame:
    """Copy the people rows into a table, add a nullable column in place and read it back."""
    name = f"nimbus_people.{_fresh_name('people')}"
    where = f"{new_work_dir(spark, 'table_add_column')}/people"
    catalog.create_table(spark, name, PEOPLE_COLUMNS, where)
    load_table(spark, tables_dir, "people").select("id", "name", "age").write.insertInto(name)
    catalog.add_column(spark, name, column, data_type)
    return catalog.scan(spark, name)


def attribution_initial_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """First sync of the five attribution tables into clean tables and a reject table.

    touches keep one row per touch_id, purchases the latest version of each line; then
    touches of unknown messages and purchases of unknown products are rejected. Returns
    per table: rows read, repeats removed, rows rejected and rows kept.
    """
    out = (out_dir or new_work_dir(spark, "attribution_initial_load")).rstrip("/")
    src = {t: load_table(spark, tables_dir, t) for t in ("shoppers", "products", "crm_messages", "crm_touches", "purchases")}

    touches = attr.touches_once(src["crm_touches"])
    purchases = attr.current_purchases(src["purchases"])
    known_messages = src["crm_messages"].select("message_id").distinct()
    known_products = src["products"].select("product_id").distinct()

    def split(rows: DataFrame, ref: DataFrame, key: str, table: str) -> None:
        # One pass: kept and rejected rows are two parts of one written folder.
        flagged = rows.join(ref.withColumn("_known", F.lit(True)), key, "left").select(
            *rows.columns, F.when(F.col("_known").isNull(), "rejected").otherwise("kept").alias("_outcome")
        )
        flagged.write.partitionBy("_outcome").parquet(f"{out}/_staged/{table}")

    for t in ("shoppers", "products", "crm_messages"):
        src[t].write.parquet(f"{out}/{t}")
    split(touches, known_messages, "message_id", "crm_touches")
    split(purchases, known_products, "product_id", "purchases")

    counts = None
    for t, raw in src.items():
        read = raw.agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(t).alias("table_name"), "rows_read")
        if t in ("crm_touches", "purchases"):
            staged = spark.read.parquet(f"{out}/_staged/{t}")
            staged.where(F.col("_outcome") == "kept").drop("_outcome").write.parquet(f"{out}/{t}")
            rejected = staged.where(F.col("_outcome") == "rejected").drop("_outcome")
            rejected.select(F.lit(t).alias("table_name"), F.to_json(F.struct(*rejected.columns)).alias("row")).write.mode(
                "append"
            ).parquet(f"{out}/rejects")
            after = staged.groupBy().agg(
                F.count(F.lit(1)).alias("_after"), F.count_if(F.col("_outcome") == "rejected").alias("rejected")
            )
        else:
            after = spark.read.parquet(f"{out}/{t}").groupBy().agg(
                F.count(F.lit(1)).alias("_after"), F.lit(0).cast("bigint").alias("rejected")
            )
        one = read.join(after.withColumn("table_name", F.lit(t)), "table_name")
        counts = one if counts is None else counts.unionByName(one)
    return counts.select(
        "table_name",
        "rows_read",
        (F.col("rows_read") - F.col("_after")).alias("duplicates"),
        "rejected",
        (F.col("_after") - F.col("rejected")).alias("kept"),
    )


def purchase_snapshot_upsert(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, merges: int = 2
) -> DataFrame:
    """Merge the purchases export into a current table keyed by purchase_id (twice by default).

    The table keeps the latest version of each line; because "latest per key" is
    order-free and idempotent, re-merging an export or merging exports in another
    order gives the same table.
    """
    path = table_path or f"{new_work_dir(spark, 'purchase_snapshot_upsert')}/purchases_current"
    export = load_table(spark, tables_dir, "purchases").select(*attr.PURCHASE_COLUMNS)
    table = KeyedSnapshot(spark, path, export.schema, hash_bucket("purchase_id", buckets=16))

    def latest(old: DataFrame, batch: DataFrame) -> DataFrame:
        return attr.current_purchases(old.unionByName(batch))

    start = table.next_version()
    for i in range(merges):
        table.merge(export, start + i, latest)
    return table.read()


def erase_shopper_data(spark: SparkSession, tables_dir: str, users: DataFrame | None = None, path: str | None = None) -> DataFrame:
    """Erase shoppers from stored copies of the tables and from attribution results; sales figures stay.

    ``users`` (``user_id``) are by default all whose account is gone. The copies stay in ``path``.
    """
    stored = erasure.TableSet(spark, path or new_work_dir(spark, "erase_shopper_data"))
    stored.replace({name: load_table(spark, tables_dir, name) for name in ("shoppers", "crm_touches", "purchases")})
    shoppers, touches, purchases = (stored.read(name) for name in ("shoppers", "crm_touches", "purchases"))
    stored.replace({"attribution": attr.credit(touches, purchases, load_table(spark, tables_dir, "crm_messages"))})
    if users is None:
        users = erasure.users_without_account(shoppers, touches, purchases)
    report = erasure.erase_users(stored, users, personal=("shoppers", "crm_touches", "attribution"), sales=("purchases",))
    return report.where("table_name != 'attribution'")
