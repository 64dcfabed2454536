"""Keyed snapshot tables that micro-batches merge into, safely under retries.

Without a table format that offers MERGE, a keyed table is kept as versioned
partitions: ``<path>/v=<version>/a=<attempt>/_part=<p>/`` holds the rows of partition
``p`` as of ``version`` (a micro-batch number), and ``<path>/_manifest/v=<version>`` lists the
``(part, version, attempt)`` that hold the whole table as of that version. So a reader opens one
manifest and the current parts, however many batches there have been. A merge of batch ``N``
reads, for each partition the batch touches, the newest version older than ``N``, combines it
with the batch and writes version ``N``; only touched partitions are written. Replaying batch
``N`` rebuilds the same version in a new attempt folder, readers see only committed
attempts, and nothing is ever overwritten or deleted.

``BatchFolders`` is the append-only counterpart: one folder per micro-batch attempt and
a log naming the attempts that count.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

MANIFEST_SCHEMA = "part string, version bigint, attempt string, has_rows boolean"
BATCH_LOG_SCHEMA = "batch_id bigint, attempt string"
_PART_IN_PATH = re.compile(r"/_part=([^/]+)/")


def folder_of(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it knows it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, path: str) -> bool:
    files, path = folder_of(spark, path)
    return files.exists(path)


def versions(spark: SparkSession, folder: str, before: int | None = None) -> Iterator[int]:
    """Numbers of the ``v=<n>`` folders in ``folder``, newest first (older than ``before``).

    The one just before is tried without listing the folder, because versions mostly follow each other.
    """
    if before is not None and exists(spark, f"{folder}/v={before - 1}"):
        yield before - 1
        before -= 1
    if exists(spark, folder):
        files, path = folder_of(spark, folder)
        found = (int(name[2:]) for name in (status.getPath().getName() for status in files.listStatus(path)) if name.startswith("v="))
        yield from sorted((v for v in found if before is None or v < before), reverse=True)


def write_entry(spark: SparkSession, rows: list[dict], folder: str) -> None:
    """Add a small JSON file to ``folder``, whole or not at all, without starting a Spark job."""
    name = uuid.uuid4().hex
    files, unfinished = folder_of(spark, f"{folder}/_{name}")
    stream = files.create(unfinished)
    stream.write("\n".join(map(json.dumps, rows)).encode())
    stream.close()
    files.rename(unfinished, folder_of(spark, f"{folder}/{name}.json")[1])


class KeyedSnapshot:
    """A table of ``schema`` divided by ``part_of()`` into independently versioned parts.

    ``part_of`` returns a column expression over the table's columns with simple values
    (integers or dates), for example a hash bucket of the key or the day of a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, part_of: Callable[[], Column]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.part_of = part_of

    def _manifest(self, before: int | None = None) -> dict[str, tuple[int, str, bool]]:
        """Version, attempt and whether it has rows, for each part of the newest version (older than ``before``)."""
        for version in versions(self.spark, f"{self.path}/_manifest", before):
            rows = self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.path}/_manifest/v={version}")
            # One row per part: bounded by the partitioning, not by the data. Attempts of one version hold
            # the same rows, so any committed one will do.
            entries = sorted((r["part"], r["version"], r["attempt"], r["has_rows"]) for r in rows.collect())
            if entries:
                return {part: entry for part, *entry in entries}
        return {}

    def next_version(self) -> int:
        """One more than the newest committed version (0 for a new table)."""
        return max((version for version, _, _ in self._manifest().values()), default=-1) + 1

    def read(self, before: int | None = None, parts: list[str] | None = None) -> DataFrame:
        """Committed rows, as of the versions older than ``before`` when given."""
        return self._rows(self._manifest(before), parts)

    def _rows(self, manifest: dict[str, tuple[int, str, bool]], parts: list[str] | None) -> DataFrame:
        chosen = manifest if parts is None else [p for p in parts if p in manifest]
        paths = [f"{self.path}/v={v}/a={a}/_part={p}" for p in chosen for v, a, has_rows in [manifest[p]] if has_rows]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, batch: DataFrame, version: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[str]:
        """Write version ``version`` of every part that ``batch`` touches, and return these parts.

        ``combine(old_rows, batch_rows)`` returns the new rows of the touched parts and
        must depend on its inputs only, so that a replayed batch writes the same rows.
        """
        keyed = batch.withColumn("_part", self.part_of().cast("string"))
        parts = [r["_part"] for r in keyed.select("_part").distinct().collect()]
        if not parts:
            return parts
        manifest = self._manifest(before=version)
        old = self._rows(manifest, parts)
        cols = [f.name for f in self.schema.fields]
        new = combine(old, keyed.drop("_part")).select(*cols)
        attempt = uuid.uuid4().hex
        out = f"{self.path}/v={version}/a={attempt}"
        new.withColumn("_part", self.part_of().cast("string")).write.partitionBy("_part").parquet(out)
        files = self.spark.read.schema(self.schema).parquet(out).inputFiles()
        present = {m.group(1) for f in files if (m := _PART_IN_PATH.search(f))}
        manifest |= {p: (int(version), attempt, p in present) for p in set(parts) | present}
        entries = [{"part": part, "version": v, "attempt": a, "has_rows": has_rows} for part, (v, a, has_rows) in manifest.items()]
        write_entry(self.spark, entries, f"{self.path}/_manifest/v={version}")
        return parts


def hash_bucket(*cols: str, buckets: int = 16) -> Callable[[], Column]:
    """Part function: a hash bucket of the key columns."""
    return lambda: F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets))


def day_of(col: str, part_seconds: int = 86_400) -> Callable[[], Column]:
    """Part function: the epoch-aligned interval (a UTC day by default) of a timestamp column.

    Narrower parts (for example an hour) make each micro-batch rewrite less of a large
    table, at the cost of more, smaller files.
    """
    width = int(part_seconds) * 1_000_000
    return lambda: F.floor(F.unix_micros(F.col(col)) / F.lit(width))


class BatchFolders:
    """An append-only table written one micro-batch at a time, safe under retries.

    Each attempt at batch ``N`` writes a new folder ``<path>/batch_id=N/attempt=<id>/``
    (divided by ``partition_cols`` below it) and then records itself in ``<path>/_log/v=N``.
    Writing opens nothing that is there already, and reading some batches only their own entries.
    Readers take one committed attempt per batch, so a retried batch is read once; a
    failed attempt that never reached the log is never read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition_cols: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_cols = partition_cols

    def write(self, df: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        writer = df.write
        if self.partition_cols:
            writer = writer.partitionBy(*self.partition_cols)
        writer.parquet(f"{self.path}/batch_id={batch_id}/attempt={attempt}")
        write_entry(self.spark, [{"batch_id": int(batch_id), "attempt": attempt}], f"{self.path}/_log/v={batch_id}")

    def _attempts(self, upto: int | None, batches: list[int] | None = None) -> list[tuple[int, str]]:
        log = f"{self.path}/_log"
        logs = [log] if batches is None else [f"{log}/v={b}" for b in batches]
        logs = [path for path in logs if exists(self.spark, path)]
        if not logs:
            return []
        log = self.spark.read.schema(BATCH_LOG_SCHEMA).option("recursiveFileLookup", "true").json(logs)
        if upto is not None:
            log = log.where(F.col("batch_id") <= F.lit(upto))
        # One row per micro-batch.
        rows = log.groupBy("batch_id").agg(F.max("attempt").alias("a")).collect()
        return [(r["batch_id"], r["a"]) for r in rows]

    def read(self, upto: int | None = None, batches: list[int] | None = None) -> DataFrame:
        """Rows of the committed batches (up to ``upto``, or only ``batches``), with ``batch_id``
        and the partition columns."""
        fields = [f for f in self.schema.fields if f.name not in (*self.partition_cols, "batch_id")]
        extra = [StructField(c, self.schema[c].dataType) for c in self.partition_cols if c in self.schema.names]
        full = StructType([*fields, *extra, StructField("batch_id", LongType()), StructField("attempt", StringType())])
        attempts = self._attempts(upto, batches)
        if not attempts:
            return self.spark.createDataFrame([], full).drop("attempt")
        paths = [f"{self.path}/batch_id={b}/attempt={a}" for b, a in attempts]
        return self.spark.read.schema(full).option("basePath", self.path).parquet(*paths).drop("attempt")
