"""Incremental last-touch attribution from streams of touches and purchase exports.

Both inputs are read as streams and unioned into one query, so one checkpoint tracks
both. Each micro-batch appends its raw rows to per-batch folders (rewritten on replay),
divided by user hash bucket; finds the users it affects (buyers of new purchase
versions, receivers of new touches); recomputes attribution for those users only,
reading just their buckets of everything stored so far; and merges the result into a
table keyed by purchase line and divided by the same buckets: the affected users' rows
are replaced, so a line whose credit moved is replaced and a line that lost every
candidate disappears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from nimbus.operators import attribution as attr
from nimbus.session import load_table
from nimbus.sources.snapshots import BatchFolders, KeyedSnapshot, hash_bucket
from nimbus.sources.topics import stream_location
from nimbus.streaming.common import run, stream_paths


def _with_bucket(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("_ub", LongType())])


def _stream(spark: SparkSession, location: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    folder, opts = stream_location(spark, location)
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return spark.readStream.schema(schema).options(**opts).parquet(folder)


def incremental_attribution_refresh(
    spark: SparkSession,
    tables_dir: str,
    touches_source: str | None = None,
    purchases_source: str | None = None,
    work_dir: str | None = None,
    trigger_seconds: float | None = None,
    max_files_per_trigger: int | None = None,
    window_days: float = attr.DEFAULT_WINDOW_DAYS,
    buckets: int = 16,
) -> DataFrame:
    """Keep last-touch attribution current as touches and purchases stream in."""
    paths = stream_paths(spark, "incremental_attribution_refresh", work_dir)
    base = tables_dir.rstrip("/")
    touch_schema = load_table(spark, tables_dir, "crm_touches").select(*attr.TOUCH_COLUMNS).schema
    purchase_schema = load_table(spark, tables_dir, "purchases").select(*attr.PURCHASE_COLUMNS).schema
    messages = load_table(spark, tables_dir, "crm_messages")
    touches_path, purchases_path = paths.table("touches"), paths.table("purchases")

    touch_struct = F.struct(*[F.col(c) for c in attr.TOUCH_COLUMNS])
    purchase_struct = F.struct(*[F.col(c) for c in attr.PURCHASE_COLUMNS])
    t_stream = _stream(spark, touches_source or f"{base}/crm_touches.parquet", touch_schema, max_files_per_trigger)
    p_stream = _stream(spark, purchases_source or f"{base}/purchases.parquet", purchase_schema, max_files_per_trigger)
    both = t_stream.select(
        touch_struct.alias("t"), F.lit(None).cast(p_stream.select(purchase_struct.alias("p")).schema["p"].dataType).alias("p")
    ).unionByName(
        p_stream.select(
            F.lit(None).cast(t_stream.select(touch_struct.alias("t")).schema["t"].dataType).alias("t"),
            purchase_struct.alias("p"),
        )
    )

    credit_schema = StructType(
        [f for f in attr.credit(
            spark.createDataFrame([], touch_schema), spark.createDataFrame([], purchase_schema), messages
        ).schema.fields]
    )
    results = KeyedSnapshot(spark, paths.table("attribution"), credit_schema, hash_bucket("user_id", buckets=buckets))

    def replace_users(old: DataFrame, batch: DataFrame) -> DataFrame:
        affected = batch.select("user_id").distinct()
        kept = old.join(affected, "user_id", "left_anti")
        return kept.unionByName(batch.where(F.col("purchase_id").isNotNull()))

    bucket_of = hash_bucket("user_id", buckets=buckets)
    touch_store = BatchFolders(spark, touches_path, _with_bucket(touch_schema), partition_cols=("_ub",))
    purchase_store = BatchFolders(spark, purchases_path, _with_bucket(purchase_schema), partition_cols=("_ub",))

    def stored(folders: BatchFolders, batch_id: int, wanted: list[int]) -> DataFrame:
        # Partition pruning on the bucket: only the affected users' buckets are read.
        return folders.read(upto=batch_id).where(F.col("_ub").isin(wanted)).drop("batch_id", "_ub")

    def all_versions(purchases: DataFrame, batch_id: int) -> DataFrame:
        """The batch's purchase versions and the stored ones of the same lines."""
        earlier = purchase_store.read(upto=batch_id - 1).select(*attr.PURCHASE_COLUMNS)
        lines = purchases.select("purchase_id").distinct()
        return purchases.unionByName(earlier.join(lines, "purchase_id", "left_semi").select(*attr.PURCHASE_COLUMNS)).distinct()

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        versions = all_versions(batch.where(F.col("p").isNotNull()).select("p.*"), batch_id).persist()
        try:
            new_touches = batch.where(F.col("t").isNotNull()).select("t.*")
            touch_store.write(new_touches.withColumn("_ub", bucket_of()), batch_id)
            # A line's versions may name different users. Each of their buckets gets all versions,
            # so that whoever reads one bucket sees which version is the latest.
            homes = versions.select("purchase_id", bucket_of().alias("_ub")).distinct()
            purchase_store.write(versions.join(homes, "purchase_id"), batch_id)
            affected = (
                new_touches.select("user_id").union(versions.select("user_id")).where(F.col("user_id").isNotNull()).distinct()
            ).persist()
            wanted = [r["b"] for r in affected.select(bucket_of().alias("b")).distinct().collect()]
            t_aff = stored(touch_store, batch_id, wanted).join(affected, "user_id", "left_semi")
            latest = attr.current_purchases(stored(purchase_store, batch_id, wanted))
            credited = attr.credit(t_aff, latest.join(affected, "user_id", "left_semi"), messages, window_days)
            markers = affected.select(
                *[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "user_id" else F.col("user_id") for f in credit_schema.fields]
            )
            changes = credited.unionByName(markers).persist()
            results.merge(changes, batch_id, replace_users)
            changes.unpersist()
            affected.unpersist()
        finally:
            versions.unpersist()
            batch.unpersist()

    run(both.writeStream.foreachBatch(refresh), paths, trigger_seconds)
    return results.read().where(F.col("purchase_id").isNotNull()).select(*attr.CREDIT_COLUMNS)
