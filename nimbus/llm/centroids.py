"""k-means clustering that looks only at vectors whose nearest centroid may have changed.

Components are put on a grid of whole numbers, and centroids are rounded down to it. So
distances are exact, and the result is that of comparing every vector with every centroid in
every round, whatever the order of the rows.

Each vector keeps an upper bound on the distance to its own centroid and a lower bound on the
distance to any other. When centroids move, the upper bound grows by its centroid's drift.
The lower bound shrinks by less than the drift of the others, because a cluster lies in a
sphere around its centroid. Seen from the midpoint of another centroid's move, a point at an
angle ``a`` to the direction of the move comes closer by at most ``drift * cos(a)``. In the plane
through the move and the sphere's centre, the sphere's least angle is that of its centre less half
the angle that it fills. If the bounds leave a vector's cluster in doubt, it is compared with all
centroids exactly; ties go to the centroid with the smaller number.

Vectors are packed into blocks, each with its own bounds, so that a round is one pass without a
shuffle. What reaches the driver are sums per centroid. Blocks are cached, and lost ones are
computed again from their source.

Vectors that are null, of another size, or with a null or infinite component or one that isn't a
number are left out. Repeated rows count each time. With fewer vectors than clusters each
starts a cluster, and an empty table gives an empty result. Grid values are limited to 2^27 either
way, so that distances fit 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.session import new_work_dir

STEPS = 1024
FARTHEST = 1 << 27
#: Room for rounding when bounds are compared, relative to them.
ROUNDING = 1e-9

#: A block of vectors: their ids, and one after the other as bytes their components and bounds. ``sums`` has what the last
#: round changed per centroid (components, then count), and ``reach`` how far each cluster extends.
BLOCK = pa.schema(
    [("ids", pa.list_(pa.int64()))]
    + [(name, pa.binary()) for name in ("vectors", "cluster", "upper", "lower")]
    + [(name, pa.list_(pa.int64())) for name in ("sums", "reach")]
)
BLOCK_TYPE = "ids array<bigint>, vectors binary, cluster binary, upper binary, lower binary, sums array<bigint>, reach array<bigint>"


def on_grid(values: np.ndarray) -> np.ndarray:
    """``floor(1024 * x)`` of each component."""
    return np.clip(np.floor(values.astype(np.float64) * STEPS), -FARTHEST, FARTHEST).astype(np.int32)


def squared_distance(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of whole numbers."""
    return ((vectors.astype(np.int64) - centroids) ** 2).sum(axis=1)


@dataclass(frozen=True)
class Move:
    """A round's change of the centroids. ``reach`` says how far each cluster extended from its old centroid."""

    before: np.ndarray
    after: np.ndarray
    reach: np.ndarray

    def drift(self) -> np.ndarray:
        return np.sqrt(squared_distance(self.after, self.before))

    def approach(self) -> np.ndarray:
        """For each cluster, the most that any other centroid may have come closer to one of its vectors."""
        drift, reach = self.drift(), self.reach[:, None]
        step = self.after - self.before
        # From the middle of each centroid's move (columns) to each cluster's centre (rows).
        view = self.before[:, None] - (self.before + self.after)[None] / 2
        away = np.maximum(np.sqrt((view**2).sum(axis=2)), 1e-9)
        angle = np.arccos(np.clip((view * step[None]).sum(axis=2) / (away * np.maximum(drift, 1e-9)), -1, 1))
        least_angle = angle - np.arcsin(np.minimum(reach / away, 1))
        closer = drift * np.where(reach < away, np.cos(np.clip(least_angle, 0, np.pi / 2)), 1)
        np.fill_diagonal(closer, 0)
        return closer.max(axis=1)


@dataclass(frozen=True)
class Block:
    """Vectors with their clusters and bounds. A new block has no clusters yet."""

    vectors: np.ndarray
    cluster: np.ndarray | None = None
    upper: np.ndarray | None = None
    lower: np.ndarray | None = None

    def in_doubt(self) -> np.ndarray:
        """Positions of the vectors whose bounds allow another centroid to be as near as their own."""
        return np.flatnonzero(self.upper * (1 + ROUNDING) + ROUNDING >= self.lower * (1 - ROUNDING))

    def assign(self, move: Move) -> Block:
        """The block after the centroids' move."""
        if self.cluster is None:
            n = len(self.vectors)
            block = Block(self.vectors, np.zeros(n, np.int32), np.empty(n), np.empty(n))
            doubt = np.arange(n)
        else:
            block = replace(
                self, cluster=self.cluster.copy(), upper=self.upper + move.drift()[self.cluster], lower=self.lower - move.approach()[self.cluster]
            )
            doubt = block.in_doubt()
            block.upper[doubt] = np.sqrt(squared_distance(block.vectors[doubt], move.after[block.cluster[doubt]]))
            doubt = block.in_doubt()
        squared = np.stack([squared_distance(block.vectors[doubt], c) for c in move.after], axis=1)
        block.cluster[doubt] = squared.argmin(axis=1)
        nearest = np.sqrt(np.partition(squared, 1, axis=1)) if len(move.after) > 1 else np.column_stack([np.sqrt(squared), np.full(len(doubt), np.inf)])
        block.upper[doubt], block.lower[doubt] = nearest[:, 0], nearest[:, 1]
        return block

    def change(self, earlier: Block, k: int) -> np.ndarray:
        """What the vectors that changed cluster add to each centroid's sum of vectors and count."""
        change = np.zeros((k, self.vectors.shape[1] + 1), np.int64)
        moved = np.flatnonzero(self.cluster != earlier.cluster) if earlier.cluster is not None else np.arange(len(self.cluster))
        for clusters, sign in ((self.cluster, 1), (earlier.cluster, -1)):
            for c in np.unique(clusters[moved]) if clusters is not None else ():
                members = self.vectors[moved[clusters[moved] == c]]
                change[c] += sign * np.append(members.sum(axis=0, dtype=np.int64), len(members))
        return change

    def reach(self, k: int) -> np.ndarray:
        """How far each cluster extends from its centroid here, rounded up."""
        farthest = np.zeros(k)
        np.maximum.at(farthest, self.cluster, self.upper)
        return np.ceil(farthest).astype(np.int64)

    @classmethod
    def read(cls, row: dict, size: int) -> Block:
        numbers = lambda name, kind: None if row[name] is None else np.frombuffer(row[name], kind)
        return cls(numbers("vectors", np.int32).reshape(-1, size), numbers("cluster", np.int32), numbers("upper", float), numbers("lower", float))


def valid(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` finite components."""
    return (F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """The rows of ``vectors`` (an id and a vector) in blocks, without clusters."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers = on_grid(batch.column(1).flatten().to_numpy(zero_copy_only=False))
                row = {"ids": batch.column(0).to_pylist(), "vectors": numbers.tobytes()}
                yield pa.RecordBatch.from_pylist([row], BLOCK)

    return vectors.mapInArrow(pack, BLOCK_TYPE)


def _assigned(blocks: DataFrame, move: Move, size: int) -> DataFrame:
    k = len(move.after)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            earlier = Block.read(row, size)
            block = earlier.assign(move)
            row |= {name: getattr(block, name).tobytes() for name in ("cluster", "upper", "lower")}
            row |= {"sums": block.change(earlier, k).ravel().tolist(), "reach": block.reach(k).tolist()}
            yield pa.RecordBatch.from_pylist([row], BLOCK)

    return blocks.mapInArrow(assign, BLOCK_TYPE)


def _totals(blocks: DataFrame) -> tuple[list[int], list[int]]:
    """The blocks' ``sums`` added up, and their largest ``reach``: a fixed number of values."""
    numbers = blocks.select(F.size("sums").alias("n"), F.posexplode(F.concat("sums", "reach")).alias("i", "value"))
    rows = numbers.groupBy("i").agg(F.first("n").alias("n"), F.sum(F.col("value").cast("decimal(20,0)")).alias("sum"), F.max("value").alias("max")).orderBy("i").collect()
    return [int(r["sum"]) for r in rows if r["i"] < r["n"]], [r["max"] for r in rows if r["i"] >= r["n"]]


def _distances(blocks: DataFrame, centroids: np.ndarray, size: int, key: str) -> DataFrame:
    """A row per vector with its cluster and exact squared distance."""
    schema = pa.schema([(key, pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = Block.read(row, size)
            distance = squared_distance(block.vectors, centroids[block.cluster])
            yield pa.record_batch([pa.array(row["ids"], pa.int64()), pa.array(block.cluster), pa.array(distance)], schema=schema)

    return blocks.mapInArrow(measure, f"`{key}` bigint, cluster int, distance bigint")


def cluster_vectors(df: DataFrame, vector: str, key: str, size: int, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """``key``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` per vector.

    The clusters start at the ``k`` vectors whose ids have the smallest digests with ``seed``. Distances count grid steps.
    """
    vectors = df.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector")).where(valid(F.col("vector"), size))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(digest, "vector").limit(k).collect()
    after = np.array([on_grid(np.array(row["vector"])) for row in first], np.int64).reshape(-1, size)
    if not len(after):
        return vectors.selectExpr(f"id as `{key}`", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")

    sums = [0] * (len(after) * (size + 1))
    move, blocks = Move(after, after, np.zeros(len(after))), _packed(vectors, size)
    for _ in range(rounds):
        following = _assigned(blocks, move, size).persist()
        change, reach = _totals(following)
        blocks.unpersist()
        blocks, sums = following, [a + b for a, b in zip(sums, change)]
        after = move.after.copy()
        for c in range(len(after)):
            *total, count = sums[c * (size + 1) : (c + 1) * (size + 1)]
            if count:
                after[c] = [x // count for x in total]
        move = Move(move.after, after, np.array(reach, float))

    path = new_work_dir(df.sparkSession, "centroids")
    _distances(_assigned(blocks, move, size), after, size, key).write.parquet(path)
    blocks.unpersist()
    found = df.sparkSession.read.parquet(path)
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in after.tolist()]
    of_cluster = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster"))
    return found.select(
        key,
        "cluster",
        "distance",
        of_cluster([inertia.get(c, 0) for c in range(len(after))]).cast("bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        of_cluster(digests).alias("centroid_sha256"),
    )
