"""Removal of lines that recur across documents, by probing a sharded minimal perfect hash.

A line's key is the line without ASCII white space at its ends, A-Z lower-cased. Keys of at
least ``shortest`` code points that occur in at least ``documents`` documents lose all
their lines except those in the smallest document that holds them.

Only hashes of lines are shuffled, never the lines. The recurring ones go into an index of
shards. A shard's minimal perfect hash gives each of its keys a slot of its own in three
compact arrays: fingerprints, document counts and first documents. A document looks up its
lines there; the fingerprint tells whether the slot is about this line.

An index of up to ``broadcast_bytes`` goes to every task, and documents are read through
once. A larger one stays in shards: the line hashes of documents are brought to their shard,
frequent lines spread over many tasks, and only the verdicts return.

Nulls and empty texts have one empty line. An empty table gives an empty result.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.session import new_work_dir

SPACE = b" \t\n\x0b\x0c\r"
SHARD_KEYS = 500_000
BROADCAST_BYTES = 64 << 20
#: Most line hashes that are looked up in a shard together. Parts are filled by half on average.
PROBES = 2_000_000
RESULT = "struct<text:string,n_lines:bigint,n_dropped:bigint>"


def _mixed(a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
    """A hash of both halves of each key, another one for each level."""
    x = a ^ (b * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level * 0xD1B54A32D192ED03 % 2**64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    """Gives n distinct 128-bit keys the slots 0 to n - 1.

    Each level has a bit array. Keys alone at their position set the bit there, the others
    go on to the next level. A key's slot is the number of set bits before its own.
    """

    sizes: list[int] = field(default_factory=list)
    words: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint64))
    before: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray) -> PerfectHash:
        sizes, bits = [], []
        while len(a):
            size = -(-max(64, int(1.5 * len(a))) // 64) * 64
            at = (_mixed(a, b, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            bits.append(alone)
            a, b = a[~alone[at]], b[~alone[at]]
        if not sizes:
            return cls()
        words = np.packbits(np.concatenate(bits), bitorder="little").view(np.uint64)
        counts = np.bitwise_count(words).astype(np.int64)
        return cls(sizes, words, np.cumsum(counts) - counts)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or any slot, for keys that weren't built in."""
        slots, left, start = np.full(len(a), -1, np.int64), np.arange(len(a)), 0
        for level, size in enumerate(self.sizes):
            at = (_mixed(a[left], b[left], level) % np.uint64(size)).astype(np.int64) + start
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[left[hit]] = (self.before[at >> 6] + below)[hit]
            left, start = left[~hit], start + size
        return slots


@dataclass
class LineShard:
    """Recurring lines: by slot, the second half of the line's hash, its documents and the first of them."""

    hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    first: np.ndarray

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray, counts: np.ndarray, first: np.ndarray) -> LineShard:
        table = PerfectHash.build(a, b)
        order = np.argsort(table.slots(a, b))
        return cls(table, b[order], counts[order].astype(np.uint32), first[order])

    def recurring(self, a: np.ndarray, b: np.ndarray, documents: np.ndarray, least: int) -> np.ndarray:
        """Whether each line recurs and has an earlier document than its own."""
        if not len(self.first):
            return np.zeros(len(a), bool)
        slots = self.hash.slots(a, b)
        return (slots >= 0) & (self.fingerprints[slots] == b) & (self.counts[slots] >= least) & (self.first[slots] != documents)


def split(text: str | None, shortest: int) -> tuple[list[bytes], list[int], list[bytes]]:
    """The text's lines, which of them have a key that is long enough, and those lines' 128-bit hashes."""
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    at, hashes = [], []
    for i, line in enumerate(lines):
        key = line.strip(SPACE).lower()
        if len(key) >= 4 * shortest or len(key) >= shortest and len(key.decode("utf-8", "surrogatepass")) >= shortest:
            at.append(i)
            hashes.append(xxhash.xxh3_128_digest(key))
    return lines, at, hashes


def _halves(hashes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)
    return both[:, 0], both[:, 1]


def _without(lines: list[bytes], dropped: set[int]) -> dict:
    """What is left of a text."""
    kept = b"\n".join(line for i, line in enumerate(lines) if i not in dropped) if dropped else b"\n".join(lines)
    return {"text": kept.decode("utf-8", "surrogatepass"), "n_lines": len(lines), "n_dropped": len(dropped)}


def _line_hashes(shortest: int):
    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def hashes(texts: pa.Array) -> pa.Array:
        found = [list(set(split(t, shortest)[2])) for t in texts.to_pylist()]
        a, b = _halves([h for x in found for h in x])
        pairs = pa.StructArray.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32)), pairs)

    return hashes


def build_index(df: DataFrame, text: str, key: str, shortest: int, documents: int, shard_keys: int = SHARD_KEYS) -> DataFrame:
    """The index of recurring lines, a row per shard: ``shard``, ``bytes`` and the ``index`` itself."""
    spark, folder = df.sparkSession, new_work_dir(df.sparkSession, "lines")
    (
        df.select(F.col(key).cast("bigint").alias("id"), F.explode(_line_hashes(shortest)(F.coalesce(text, F.lit("")))).alias("h"))
        .groupBy("h.a", "h.b")
        .agg(F.count("*").alias("n"), F.min("id").alias("first"))
        .where(F.col("n") >= documents)
        .write.parquet(f"{folder}/recurring")
    )
    recurring = spark.read.parquet(f"{folder}/recurring")
    shards = max(1, -(-recurring.count() // shard_keys))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = (rows[c].to_numpy().view(np.uint64) for c in "ab")
        index = pickle.dumps(LineShard.build(a, b, rows["n"].to_numpy(), rows["first"].to_numpy()))
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "bytes": [len(index)], "index": [index]})

    (
        recurring.withColumn("shard", F.pmod("a", F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(build, "shard bigint, bytes bigint, index binary")
        .write.parquet(f"{folder}/index")
    )
    return spark.read.schema("shard bigint, bytes bigint, index binary").parquet(f"{folder}/index").withColumn("shards", F.lit(shards))


def drop_recurring_lines(
    df: DataFrame,
    text: str,
    key: str,
    shortest: int = 10,
    documents: int = 2,
    shard_keys: int = SHARD_KEYS,
    broadcast_bytes: int = BROADCAST_BYTES,
    probes_per_part: int = PROBES,
) -> DataFrame:
    """The columns of ``df`` and a struct ``lines``: the remaining ``text``, ``n_lines`` and ``n_dropped``.

    ``key`` is a whole number that no two rows share.
    """
    index = build_index(df, text, key, shortest, documents, shard_keys)
    size = index.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    whole = F.coalesce(F.col(text), F.lit(""))
    if size > broadcast_bytes:
        return _by_shard(df, whole, key, index, shortest, documents, probes_per_part)
    shared = df.sparkSession.sparkContext.broadcast({r["shard"]: r["index"] for r in index.select("shard", "index").collect()})
    shards = index.select("shards").first()
    count = shards[0] if shards else 1

    @F.arrow_udf(RESULT)
    def keep(texts: pa.Array, ids: pa.Array) -> pa.Array:
        rows = [split(t, shortest) for t in texts.to_pylist()]
        a, b = _halves([h for _, _, hashes in rows for h in hashes])
        owner = np.repeat(ids.to_numpy(zero_copy_only=False), [len(at) for _, at, _ in rows])
        drop = np.zeros(len(a), bool)
        shard_of = a.view(np.int64) % count
        for shard, packed in shared.value.items():
            here = np.flatnonzero(shard_of == shard)
            drop[here] = _loaded(packed).recurring(a[here], b[here], owner[here], documents)
        result, start = [], 0
        for lines, at, _ in rows:
            result.append(_without(lines, {at[i] for i in np.flatnonzero(drop[start : start + len(at)])}))
            start += len(at)
        return pa.array(result, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    return df.withColumn("lines", keep(whole, F.col(key).cast("bigint")))


@lru_cache(maxsize=256)
def _loaded(packed: bytes) -> LineShard:
    return pickle.loads(packed)


def _in_parts(probes: DataFrame, probes_per_part: int) -> tuple[DataFrame, DataFrame]:
    """The lookups with their ``part`` of the shard, and how many ``parts`` each shard has.

    A line that most documents have sends most lookups to its shard, which then has more parts than others.
    """
    parts = probes.groupBy("shard").agg(F.ceil(2 * F.count("*") / probes_per_part).alias("parts"))
    # There is a row per shard.
    return probes.join(F.broadcast(parts), "shard").withColumn("part", F.pmod(F.xxhash64("id"), "parts")), parts


def _by_shard(df: DataFrame, whole, key: str, index: DataFrame, shortest: int, documents: int, probes_per_part: int) -> DataFrame:
    """The same, with the line hashes brought to the shards."""
    shards = index.select("shards").first()[0]
    hashes = df.select(F.col(key).cast("bigint").alias("id"), F.explode(_line_hashes(shortest)(whole)).alias("h"))
    folder = new_work_dir(df.sparkSession, "probes")
    hashes.select("id", "h.a", "h.b", F.pmod("h.a", F.lit(shards)).alias("shard")).write.parquet(folder)
    probes = df.sparkSession.read.schema("id bigint, a bigint, b bigint, shard bigint").parquet(folder)
    probes, parts = _in_parts(probes, probes_per_part)
    spread = index.join(F.broadcast(parts), "shard").select("shard", "index", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))

    def probe(rows: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or shard.empty:
            return rows[["id", "a", "b"]].iloc[:0]
        a, b = (rows[c].to_numpy().view(np.uint64) for c in "ab")
        return rows.loc[pickle.loads(shard["index"].iloc[0]).recurring(a, b, rows["id"].to_numpy(), documents), ["id", "a", "b"]]

    dropped = (
        probes.groupBy("shard", "part")
        .cogroup(spread.groupBy("shard", "part"))
        .applyInPandas(probe, "id bigint, a bigint, b bigint")
        .groupBy(F.col("id").alias("_id"))
        .agg(F.collect_list(F.struct("a", "b")).alias("_dropped"))
    )

    @F.arrow_udf(RESULT)
    def keep(texts: pa.Array, drops: pa.Array) -> pa.Array:
        result = []
        for value, drop in zip(texts.to_pylist(), drops.to_pylist()):
            lines, at, hashes = split(value, shortest)
            gone = {np.array([d["a"], d["b"]], np.int64).tobytes() for d in drop or ()}
            result.append(_without(lines, {i for i, h in zip(at, hashes) if h in gone}))
        return pa.array(result, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    return df.join(dropped, F.col(key) == F.col("_id"), "left").withColumn("lines", keep(whole, F.col("_dropped"))).drop("_id", "_dropped")
