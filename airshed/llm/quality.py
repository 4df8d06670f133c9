"""Document quality classification with a factorisation machine.

A document is a sparse vector of hashed words, statistics of its structure and
numeric metadata. The model adds a weight per feature and a low-rank weight per
pair of features. Half of (the square of the sum minus the sum of the squares)
gives all pair terms in time linear in the number of features.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import keep_about

WORD_BUCKETS = 1 << 16
STATISTICS = 13
#: Positions of letters, digits, white space and so on among the 256 byte values.
_LOWER, _UPPER, _DIGIT = slice(97, 123), slice(65, 91), slice(48, 58)


def features(text: str | None, metadata: Sequence[float | None] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one document; a null text counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n, words = max(1, len(raw)), Counter(text.split())
    total = max(1, sum(words.values()))
    letters = seen[_LOWER].sum() + seen[_UPPER].sum() + seen[128:].sum()
    marks = n - letters - seen[_DIGIT].sum() - seen[[9, 10, 13, 32]].sum()
    stats = [
        1.0, np.log1p(len(text)) / 12, seen[_UPPER].sum() / n, marks / n, seen[_DIGIT].sum() / n,
        min(1.0, seen[10] * 20 / n), len(words) / total, max(words.values(), default=0) / total,
        min(1.0, marks / total), min(1.0, n / total / 20), seen[[33, 35, 36, 37, 38, 42, 124]].sum() / total / 3,
        seen[128:].sum() / n, float(not words),
    ]
    for value in metadata:
        missing = value is None or value != value
        stats += [0.0 if missing else np.sign(value) * np.log1p(abs(value)) / 12, float(missing)]
    idx = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) & (WORD_BUCKETS - 1) for w in words), np.int32, len(words))
    values = np.full(len(words), 1 / np.sqrt(max(1, len(words))), np.float32)
    return (np.r_[idx, WORD_BUCKETS + np.arange(len(stats), dtype=np.int32)], np.r_[values, np.asarray(stats, np.float32)])


@dataclass(frozen=True)
class QualityModel:
    linear: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...]

    def score(self, idx: np.ndarray, x: np.ndarray) -> float:
        """Probability of label 1."""
        weighted = self.factors[idx] * x[:, None]
        pairs = (weighted.sum(axis=0) ** 2 - (weighted**2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.linear[idx] @ x + pairs, -30, 30))))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", metadata: Sequence[str] = (),
    sample_rows: int = 8000, rank: int = 8, epochs: int = 12,
) -> QualityModel:
    """Learn ``label`` (0 or 1) from about ``sample_rows`` labelled documents.

    The sample is chosen by a hash of the key, which bounds the cost of the fit
    for a corpus of any size. Null labels are skipped. Without any labelled
    document every score is 0.5.
    """
    labels = labels.select(key, F.col(label).cast("int").alias("_label")).where(F.col("_label").isin(0, 1))
    labels = labels.groupBy(key).agg(F.max("_label").alias("_label"))
    share = min(1.0, sample_rows / max(1, labels.count()))
    chosen = F.broadcast(labels.where(keep_about(key, F.lit(share))))
    names = list(metadata)
    rows = docs.select(key, "text", *[F.col(c).cast("double").alias(f"_m{i}") for i, c in enumerate(names)]).join(chosen, key)

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            meta = batch[[f"_m{i}" for i in range(len(names))]].to_numpy()
            found = [features(t, m) for t, m in zip(batch["text"], meta)]
            yield pd.DataFrame({"i": [i.tobytes() for i, _ in found], "x": [x.tobytes() for _, x in found], "y": batch["_label"]})

    size = WORD_BUCKETS + STATISTICS + 2 * len(names)
    rng = np.random.default_rng(11)
    linear, factors = np.zeros(size, np.float32), rng.normal(0, 0.01, (size, rank)).astype(np.float32)
    data = [(np.frombuffer(r["i"], np.int32), np.frombuffer(r["x"], np.float32), r["y"])
            for r in sorted(rows.mapInPandas(featurise, "i binary, x binary, y int").collect(), key=lambda r: bytes(r["i"]))]
    seen_linear, seen_factors = np.full(size, 1e-6, np.float32), np.full((size, rank), 1e-6, np.float32)
    for _ in range(epochs if data else 0):
        for at in np.array_split(rng.permutation(len(data)), max(1, len(data) // 64)):
            idx = np.concatenate([data[i][0] for i in at])
            x = np.concatenate([data[i][1] for i in at])
            row = np.repeat(np.arange(len(at)), [len(data[i][0]) for i in at])
            start = np.r_[0, np.flatnonzero(np.diff(row)) + 1]
            weighted = factors[idx] * x[:, None]
            total = np.add.reduceat(weighted, start)
            pairs = (total**2 - np.add.reduceat(weighted**2, start)).sum(axis=1) / 2
            margin = np.add.reduceat(linear[idx] * x, start) + pairs
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - [data[i][2] for i in at]).astype(np.float32) / len(at)
            used, inverse = np.unique(idx, return_inverse=True)
            pull = np.bincount(inverse, error[row] * x, len(used)) + 1e-6 * linear[used]
            seen_linear[used] += pull**2
            linear[used] -= 0.1 * pull / np.sqrt(seen_linear[used])
            each = (error[row] * x)[:, None] * (total[row] - weighted)
            pull = np.stack([np.bincount(inverse, each[:, f], len(used)) for f in range(rank)], 1) + 1e-5 * factors[used]
            seen_factors[used] += pull**2
            factors[used] -= 0.03 * pull / np.sqrt(seen_factors[used])
    return QualityModel(linear, factors, tuple(names))


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``score`` and ``predicted`` (1 if the score reaches the threshold).

    A null text scores as the empty text. Only the text and the model's metadata columns are read.
    """
    names = model.metadata

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            meta = batch[[f"_m{i}" for i in range(len(names))]].to_numpy()
            found = np.array([model.score(*features(t, m)) for t, m in zip(batch["text"], meta)], float)
            yield pd.DataFrame({key: batch[key], "score": found, "predicted": (found >= threshold).astype("int32")})

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(key, "text", *[F.col(c).cast("double").alias(f"_m{i}") for i, c in enumerate(names)])
    return rows.mapInPandas(score, f"{key} {kind}, score double, predicted int")
