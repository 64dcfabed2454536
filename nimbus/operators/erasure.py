"""Erasing people from stored tables: their own rows go, and sales lose the buyer but keep the figures."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.sources.snapshots import folder_of, versions, write_entry


class TableSet:
    """Stored tables that are replaced together.

    Every replacement writes new folders first. A small entry then names the current folder of
    each table, so a run that fails before it leaves all tables as they were. Afterwards the
    replaced folders are deleted, as far as this object wrote them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: dict[str, str] = {}

    def _current(self) -> tuple[int, dict[str, str]]:
        for version in versions(self.spark, f"{self.path}/_current"):
            rows = self.spark.read.schema("name string, folder string").json(f"{self.path}/_current/v={version}").collect()
            if rows:
                return version, {r["name"]: r["folder"] for r in rows}
        return -1, {}

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{self._current()[1][name]}")

    def replace(self, tables: dict[str, DataFrame]) -> None:
        version, current = self._current()
        new = {name: f"{name}/{uuid.uuid4().hex}" for name in tables}
        for name, table in tables.items():
            table.write.parquet(f"{self.path}/{new[name]}")
        entries = [{"name": name, "folder": folder} for name, folder in (current | new).items()]
        write_entry(self.spark, entries, f"{self.path}/_current/v={version + 1}")
        for name in tables:
            if name in self._written:
                files, folder = folder_of(self.spark, f"{self.path}/{self._written[name]}")
                files.delete(folder, True)
        self._written |= new


def users_without_account(shoppers: DataFrame, touches: DataFrame, purchases: DataFrame) -> DataFrame:
    """Users with messages or purchases whose account is gone."""
    seen = touches.select("user_id").union(purchases.select("user_id")).where("user_id is not null").distinct()
    return seen.join(shoppers, "user_id", "left_anti")


def erase_users(tables: TableSet, users: DataFrame, personal: tuple[str, ...], sales: tuple[str, ...]) -> DataFrame:
    """Delete the rows of ``users`` (``user_id``) in ``personal`` tables, and null their id in ``sales`` tables.

    Returns per table its rows before and after, and how many were deleted and anonymised. Repeated
    and null ids in ``users`` change nothing.
    """
    users = users.select("user_id").where("user_id is not null").distinct().persist()
    try:
        rows = {name: tables.read(name) for name in (*personal, *sales)}
        before = {name: table.count() for name, table in rows.items()}
        known = users.withColumnRenamed("user_id", "erased")
        replaced = {name: rows[name].join(users, "user_id", "left_anti").select(rows[name].columns) for name in personal}
        for name in sales:
            kept_id = F.when(F.col("erased").isNull(), F.col("user_id")).alias("user_id")
            columns = [kept_id if c == "user_id" else F.col(c) for c in rows[name].columns]
            replaced[name] = rows[name].join(known, F.col("user_id") == F.col("erased"), "left").select(columns)
        anonymised = {name: rows[name].join(users, "user_id", "left_semi").count() for name in sales}
        tables.replace(replaced)
    finally:
        users.unpersist()
    after = {name: tables.read(name).count() for name in rows}
    report = [(name, before[name], before[name] - after[name], anonymised.get(name, 0), after[name]) for name in rows]
    return tables.spark.createDataFrame(report, "table_name string, rows_before bigint, deleted bigint, anonymised bigint, rows_after bigint")
