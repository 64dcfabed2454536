"""Shared pieces of the streaming jobs: running a query, record dedupe, work folders."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nimbus.session import new_work_dir
from nimbus.sources.topics import read_topic_stream

TOPIC_TABLE = "weather_messages"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output tables."""

    root: str
    job: str = "stream"

    @property
    def query_name(self) -> str:
        """Name of the running query: the job and a short digest of its folder."""
        return f"{self.job}_{hashlib.sha1(self.root.encode()).hexdigest()[:10]}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def stream_paths(spark: SparkSession, job: str, work_dir: str | None) -> StreamPaths:
    """The job's folder: ``work_dir`` when given (to resume a run), else a fresh one."""
    return StreamPaths((work_dir or new_work_dir(spark, job)).rstrip("/"), job)


def running_query_name(job: str, work_dir: str) -> str:
    """The name under which a job's query runs for ``work_dir`` (see ``spark.streams.active``)."""
    return StreamPaths(work_dir.rstrip("/"), job).query_name


@dataclass(frozen=True)
class Topic:
    """Where a job reads its topic: a folder of files, or with ``format="kafka"`` a broker's topic."""

    location: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


def topic_stream(
    spark: SparkSession, tables_dir: str, source: str | Topic | None, max_files_per_trigger: int | None
) -> DataFrame:
    """The topic as a stream; by default the topic table of ``tables_dir``."""
    if not isinstance(source, Topic):
        source = Topic(source or f"{tables_dir.rstrip('/')}/{TOPIC_TABLE}.parquet")
    return read_topic_stream(spark, source.location, source.format, source.options, max_files_per_trigger)


def each_row_once(stream: DataFrame, keys: list[str]) -> DataFrame:
    """The stream with each distinct ``keys`` once, in whatever order and however late copies come.

    The state store keeps one entry per key for good, so no earlier output is read. It goes
    back with the checkpoint, so that a replayed batch brings the same rows again.
    """
    return stream.dropDuplicates(keys)


def held(handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A micro-batch function that reads its batch once, however often ``handle`` uses it."""

    def run_held(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    return run_held


def run(writer: DataStreamWriter, paths: StreamPaths, trigger_seconds: float | None) -> StreamingQuery:
    """Start the query; with no interval, process all available input once and return.

    With ``trigger_seconds`` the query keeps running, one micro-batch per interval; it is
    named ``paths.query_name`` and can be found in ``spark.streams.active``.
    """
    writer = writer.option("checkpointLocation", paths.checkpoint).queryName(paths.query_name)
    if trigger_seconds is None:
        query = _start(writer.trigger(availableNow=True))
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
        return query
    return _start(writer.trigger(processingTime=f"{trigger_seconds} seconds"))


def _start(writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with its state on disk, unless the session names a state store of its own.

    The default store holds all keys in the executors' memory, which runs out in a long run.
    """
    conf = SparkSession.active().conf
    chosen = conf.get(STATE_STORE)
    if not chosen.endswith(".HDFSBackedStateStoreProvider"):
        return writer.start()
    conf.set(STATE_STORE, chosen.rpartition(".")[0] + ".RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, chosen)
