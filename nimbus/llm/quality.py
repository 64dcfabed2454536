"""Document quality scores from a small byte-level convolutional network.

The network reads the UTF-8 bytes of a whole text. Each byte has a learned embedding.
Learned filters slide over overlapping chunks of ``2 * STRIDE`` bytes in steps of
``STRIDE``, each filter keeps its strongest response anywhere in the text, and a
logistic layer turns these responses into the probability that the text is good.

Training runs on the driver over a bounded sample of labelled texts. Scoring runs in
the tasks, a fixed number of bytes at a time, so long texts need no more memory.

Nulls and empty texts are scored as one chunk of padding. Equal texts get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRIDE = 4
EMBEDDING = 4
FILTERS = 32
#: Bytes convolved at once.
BLOCK_BYTES = 1 << 19


@dataclass(frozen=True)
class QualityNetwork:
    """Weights: byte embeddings, filters over a chunk's bytes, and the logistic layer."""

    embedding: np.ndarray  # (256, EMBEDDING)
    filters: np.ndarray  # (2 * STRIDE * EMBEDDING, FILTERS)
    filter_bias: np.ndarray  # (FILTERS,)
    weights: np.ndarray  # (FILTERS,)
    bias: float

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """The probability of good quality for each text, over all of its bytes."""
        data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        pooled = np.full((len(data), FILTERS), -np.inf, np.float32)
        for owners, block, starts in _blocks(data):
            responses = self._convolve(block, starts)
            bounds = np.append(starts, len(responses))
            for owner, a, b in zip(owners, bounds[:-1], bounds[1:]):
                np.maximum(pooled[owner], responses[a:b].max(axis=0), out=pooled[owner])
        return self._combine(np.maximum(pooled + self.filter_bias, 0))

    def _convolve(self, block: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Responses of every chunk; a chunk that would cross into the next text gets -inf."""
        steps = np.take(self.embedding, block, axis=0).reshape(-1, STRIDE * EMBEDDING)
        half = STRIDE * EMBEDDING
        responses = steps @ self.filters[:half]
        responses[:-1] += (steps @ self.filters[half:])[1:]
        responses[np.append(starts[1:], len(steps)) - 1] = -np.inf
        return responses

    def _combine(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30)))


def _blocks(data: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pack texts into blocks of about BLOCK_BYTES: (text of each piece, bytes, first step of each piece).

    A longer text is cut into pieces that overlap by one step, so that no chunk is lost.
    """
    owners, pieces, size = [], [], 0
    for owner, text in enumerate(data):
        for at in range(0, max(1, len(text)), BLOCK_BYTES):
            piece = text[at : at + BLOCK_BYTES + STRIDE]
            if at and len(piece) <= STRIDE:
                continue  # wholly inside the piece before
            width = max(2 * STRIDE, -(-len(piece) // STRIDE) * STRIDE)
            pieces.append(piece.ljust(width, b"\0"))
            owners.append(owner)
            size += width
            if size >= BLOCK_BYTES:
                yield _packed(owners, pieces)
                owners, pieces, size = [], [], 0
    if pieces:
        yield _packed(owners, pieces)


def _packed(owners: list[int], pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([len(p) // STRIDE for p in pieces])
    return np.array(owners), np.frombuffer(b"".join(pieces), np.uint8), np.concatenate([[0], ends[:-1]])


def train(texts: Sequence[str | None], labels: Sequence[int], epochs: int = 12, seed: int = 7) -> QualityNetwork:
    """Fit the network by gradient descent (Adam) on the logistic loss, both classes weighted alike.

    With one class only, or no rows, the result scores every text with that class's share
    (0.5 without rows).
    """
    y = np.asarray(labels, np.float32)
    rng = np.random.default_rng(seed)
    p = {
        "embedding": rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        "filters": rng.normal(0, 0.15, (2 * STRIDE * EMBEDDING, FILTERS)).astype(np.float32),
        "filter_bias": np.zeros(FILTERS, np.float32),
        "weights": rng.normal(0, 0.1, FILTERS).astype(np.float32),
        "bias": np.zeros(1, np.float32),
    }
    if len(set(y.tolist())) < 2:
        share = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
        return QualityNetwork(p["embedding"], p["filters"], p["filter_bias"], np.zeros(FILTERS, np.float32), float(np.log(share / (1 - share))))
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(np.float32)
    first = {k: np.zeros_like(v) for k, v in p.items()}
    second = {k: np.zeros_like(v) for k, v in p.items()}
    step, batch = 0, 32
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs) + 0.0005
        order = rng.permutation(len(data))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            step += 1
            for k, g in _gradients(p, [data[i] for i in rows], y[rows], weight[rows]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                p[k] = p[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-7)
    return QualityNetwork(p["embedding"], p["filters"], p["filter_bias"], p["weights"], float(p["bias"][0]))


def _gradients(p: dict, data: list[bytes], y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the loss. Only the chunk that won each filter's maximum passes one back."""
    net = QualityNetwork(p["embedding"], p["filters"], p["filter_bias"], p["weights"], float(p["bias"][0]))
    chunk = 2 * STRIDE
    pieces = [d.ljust(max(chunk, -(-len(d) // STRIDE) * STRIDE), b"\0") for d in data]
    _, block, starts = _packed(list(range(len(data))), pieces)
    responses = net._convolve(block, starts)
    bounds = np.append(starts, len(responses))
    winner = np.stack([a + responses[a:b].argmax(axis=0) for a, b in zip(bounds[:-1], bounds[1:])])
    pooled = np.maximum(np.take_along_axis(responses, winner, axis=0) + p["filter_bias"], 0)
    error = (net._combine(pooled) - y) * weight / len(data)
    back = (error[:, None] * p["weights"]) * (pooled > 0)
    won = block[winner[..., None] * STRIDE + np.arange(chunk)]  # (text, filter, byte of the chunk)
    embedding = np.zeros_like(p["embedding"])
    spread = p["filters"].reshape(chunk, EMBEDDING, FILTERS).transpose(2, 0, 1)
    np.add.at(embedding, won, back[..., None, None] * spread)
    return {
        "embedding": embedding,
        "filters": np.einsum("tf,tfk->kf", back, p["embedding"][won].reshape(len(data), FILTERS, -1)),
        "filter_bias": back.sum(axis=0),
        "weights": (error[:, None] * pooled).sum(axis=0) + 1e-4 * p["weights"],
        "bias": np.array([error.sum()], np.float32),
    }


def fit(df: DataFrame, labels: DataFrame, text: str, label: str, key: str, sample_rows: int = 4000, longest: int = 20_000) -> QualityNetwork:
    """Train on texts of ``df`` that ``labels`` (``key`` and ``label``: 1 good, 0 bad) marks.

    At most ``sample_rows`` labels are used, half of them 1 and half 0: those with the
    smallest hash of ``key``, so that the same tables give the same network. Texts of more
    than ``longest`` code points aren't used for training. Together the two limits bound what
    the driver receives.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    order = [F.xxhash64("_key"), F.col("_key")]
    good, bad = (known.where(F.col("_label") == y).orderBy(*order).limit(sample_rows // 2) for y in (1, 0))
    rows = (
        df.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))
        .join(F.broadcast(good.union(bad)), "_key")  # at most sample_rows rows
        .where(F.char_length("_text") <= longest)
        .orderBy(*order)
        .collect()
    )
    return train([r["_text"] for r in rows], [r["_label"] for r in rows])


def quality_score(network: QualityNetwork, text: Column | str) -> Column:
    """A column with the probability that each whole text is good."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.score(texts.to_pylist()).astype(np.float64))

    return score(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
