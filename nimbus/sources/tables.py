"""Keyed tables in the Spark catalog: create, insert with generated keys, scan, add columns.

Tables are Parquet data source tables at an explicit location, so the data lives in the
shared file system and any session can attach to it again with ``create_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_table(spark: SparkSession, name: str, columns_ddl: str, location: str) -> DataFrame:
    """Create the namespace and table if absent; returns the table's column names and types."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name.rsplit('.', 1)[0])}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns_ddl}) USING parquet LOCATION '{location}'")
    return spark.sql(f"DESCRIBE TABLE {_quote(name)}").select("col_name", "data_type")


def insert_with_ids(spark: SparkSession, name: str, rows: DataFrame, id_column: str = "id") -> None:
    """Append ``rows`` to a table, giving each a new random UUID in ``id_column``.

    Columns are matched by name, so the order of ``rows`` does not matter.
    """
    target = spark.table(name)
    cols = [c for c in target.columns if c != id_column]
    keyed = rows.select(F.expr("uuid()").alias(id_column), *cols)
    keyed.select(*target.columns).write.insertInto(name)


def scan(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a table."""
    return spark.table(name)


def add_column(spark: SparkSession, name: str, column: str, data_type: str) -> None:
    """Add a nullable column in place; existing rows read NULL. Existing names are rejected."""
    existing = {c.lower() for c in spark.table(name).columns}
    if column.lower() in existing:
        raise ValueError(f"column {column!r} already exists in {name}")
    spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS (`{column}` {data_type})")
