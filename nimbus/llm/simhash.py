"""Near-duplicate groups by SimHash and covering locality-sensitive hashing.

A fingerprint has 64 bits; similar texts differ in few of them. Two fingerprints are
linked if at most ``radius`` bits differ, and linked texts form a group together with
everything linked to them.

Covering hashing finds every link. There are ``2 ** (radius + 1) - 1`` bit masks, built so
that for any ``radius`` bit positions some mask leaves all of them out. Linked fingerprints
therefore agree under at least one mask and meet in its bucket. Only distinct fingerprints
are hashed, so copies cost nothing here. Buckets with very many fingerprints are split by
further masks that keep the same guarantee. A bucket yields a tree of links, never all pairs.

Nulls and texts without words have fingerprint 0 and are linked like others. An empty table
gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.session import new_work_dir

BITS = 64
SEED = 42
#: Distinct fingerprints that one task compares with each other directly.
DIRECT = 2048
#: Distinct fingerprints of one bucket that are brought together in one row.
BUCKET_LIMIT = 100_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles, repeats included, as an unsigned 64-bit number.

    Words are separated by ASCII white space and A-Z are lower-cased. With fewer words than
    a shingle has, all of them are one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(p), SEED) for p in parts], ">u8")
    set_bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column | str, shingle: int = 3) -> Column:
    """The fingerprint as a (signed) bigint column."""

    @F.arrow_udf("bigint")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return column(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which, for any ``radius`` positions, at least one has none of these positions.

    Position i carries a vector of radius + 1 bits, and mask v holds the positions whose
    vector has an odd product with v. For ``radius`` vectors some v gives only even products.
    """
    vectors = [i % (2 ** (radius + 1) - 1) + 1 for i in range(BITS)]
    return [
        sum(1 << i for i, vector in enumerate(vectors) if (vector & v).bit_count() % 2)
        for v in range(1, 2 ** (radius + 1))
    ]


def finer_masks(mask: int, radius: int) -> list[int]:
    """Masks that add to ``mask`` one of radius + 1 parts of the positions it leaves out."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    return [mask | sum(1 << i for i in free[part :: radius + 1]) for part in range(radius + 1)]


def bucket_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the distinct fingerprints ``values`` just as all links within ``radius`` would."""
    if len(values) < 2:
        return []
    if len(values) > DIRECT:
        free = int(np.bitwise_or.reduce(values ^ values[0]))
        links = []
        for mask in finer_masks(~free & (2**BITS - 1), radius):
            keys = values & np.uint64(mask)
            order = np.argsort(keys, kind="stable")
            cuts = np.flatnonzero(np.diff(keys[order])) + 1
            for part in np.split(values[order], cuts):
                links += bucket_links(part, radius)
        return links
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    label = np.arange(len(values))
    while True:
        lowest = np.where(near, label[None, :], len(values)).min(axis=1)
        lowest = lowest[lowest]
        if (lowest == label).all():
            return [(int(a), int(b)) for a, b in zip(values, values[label]) if a != b]
        label = lowest


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write the table to the shared work folder and read it back, which ends its lineage."""
    path = new_work_dir(df.sparkSession, f"simhash/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def links(fingerprints: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) that connect the distinct values of column ``f`` as all pairs within ``radius`` bits would."""
    spark = fingerprints.sparkSession

    def signed(v: int) -> int:
        return v - 2**BITS if v >> (BITS - 1) else v

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def connect(groups: pa.Array) -> pa.Array:
        found = [bucket_links(np.array(g, np.int64).view(np.uint64), radius) for g in groups.to_pylist()]
        return pa.array([[{"a": signed(a), "b": signed(b)} for a, b in x] for x in found], pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    masks = covering_masks(radius)
    rows = fingerprints.select("f", F.explode(F.array(*[F.lit(signed(m)) for m in masks])).alias("mask"))
    result = None
    while True:
        rows = rows.withColumn("key", F.col("f").bitwiseAND(F.col("mask")))
        shared = _stored(rows.groupBy("mask", "key").count().where("count > 1"), "buckets")
        wide = shared.where(F.col("count") > bucket_limit)
        members = rows.join(shared.where(F.col("count") <= bucket_limit), ["mask", "key"])
        found = (
            members.groupBy("mask", "key")
            .agg(F.collect_list("f").alias("members"))
            .select(F.explode(connect("members")).alias("link"))
            .select("link.a", "link.b")
        )
        result = found if result is None else result.union(found)
        if wide.isEmpty():
            return result.distinct()
        finer = {m: finer_masks(m, radius) for m in masks}
        masks = sorted({n for ns in finer.values() for n in ns})
        table = spark.createDataFrame([(signed(m), [signed(n) for n in ns]) for m, ns in finer.items()], "mask bigint, finer array<bigint>")
        rows = (
            rows.join(wide.select("mask", "key"), ["mask", "key"])
            .join(F.broadcast(table), "mask")  # a few rows for each mask of this level
            .select("f", F.explode("finer").alias("mask"))
            .distinct()
        )


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node it can reach.

    Each round first moves the larger neighbours of a node to its smallest neighbour, then
    the smaller ones. Paths shrink quickly, so the number of rounds grows with the logarithm
    of the number of nodes. Every round is written to the shared folder.
    """
    edges = _stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = _stored(small.select("e.a", "e.b").where("a <> b").distinct(), "links")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicate_groups(df: DataFrame, text: str, key: str, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per row of ``df``: ``key``, ``fingerprint`` (bigint) and ``component_id``, the group's smallest key.

    A text without near-duplicates is a group of its own.
    """
    rows = _stored(df.select(F.col(key).alias("id"), fingerprint_column(text, shingle).alias("f")), "fingerprints")
    distinct = _stored(rows.groupBy("f").agg(F.min("id").alias("first")), "distinct")
    roots = components(links(distinct, radius))
    rooted = distinct.join(roots, distinct["f"] == roots["node"], "left").select("f", "first", F.coalesce("root", "f").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(lowest, "root").select("f", "component_id")
    return rows.join(named, "f").select(F.col("id").alias(key), F.col("f").alias("fingerprint"), "component_id")
