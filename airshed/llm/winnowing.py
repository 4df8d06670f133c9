"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters gets a rolling hash. Of each ``WINDOW``
consecutive hashes the least is kept, the rightmost one on a tie. Two texts that
share a run of at least ``GRAM + WINDOW - 1`` characters therefore share a kept
hash, and its position says where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

GRAM = 12
WINDOW = 20
#: Rows whose fingerprints leave a task together, to bound its memory.
FRAME_ROWS = 500


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def winnow(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Kept 32-bit hashes in text order, and the character positions where their runs start.

    A text shorter than ``GRAM`` counts as one run; an empty or null text keeps nothing.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    base = np.uint64(0x100000001B3)
    if len(codes) < GRAM:
        total = np.uint64(len(codes))
        for c in codes:
            total = np.uint64((int(total) * int(base) + int(c)) % 2**64)
        return (_spread(np.array([total])) >> np.uint64(32)).astype(np.uint32), np.zeros(1, np.int64)
    # The hash of a run of 2n characters follows from those of its two halves.
    rolling, size, power = codes + np.uint64(1), 1, base
    sums = {1: (rolling, power)}
    while size * 2 <= GRAM:
        rolling = rolling[:-size] * power + rolling[size:]
        size, power = size * 2, np.uint64(int(power) ** 2 % 2**64)
        sums[size] = (rolling, power)
    for more in sorted(sums, reverse=True):
        if size + more <= GRAM:
            tail, step = sums[more]
            rolling = rolling[: len(codes) - size - more + 1] * step + tail[size : size + len(codes) - size - more + 1]
            size += more
    hashes = _spread(rolling) & np.uint64(0xFFFFFFFF00000000)
    # The low half falls with the position: the least entry is the rightmost least hash.
    least = hashes | (np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64))
    span, width = min(WINDOW, len(least)), 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: width - span], least[span - width :])
    kept = least[np.r_[True, least[1:] != least[:-1]]]
    return (kept >> np.uint64(32)).astype(np.uint32), (np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF))).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct kept hashes of two texts that both have; 1 for two empty texts."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) and not len(b):
        return 1.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def as_text(hashes: np.ndarray) -> str:
    """A fingerprint as text: eight hexadecimal digits per kept hash, in text order."""
    return hashes.astype(">u4").tobytes().hex()


def fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``fingerprint`` text and the ``positions`` of its hashes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [winnow(t) for t in batch[text]]
            yield pd.DataFrame({key: batch[key], "fingerprint": [as_text(h) for h, _ in found], "positions": [p for _, p in found]})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInPandas(run, f"{key} {kind}, fingerprint string, positions array<bigint>")


def compare_texts(pairs: DataFrame, keep: list[str], text: str, others: list[str]) -> DataFrame:
    """Fingerprint the column ``text`` and each column of ``others``, and say how alike they are.

    Returns the columns ``keep``, ``<column>_fingerprint`` and
    ``<column>_positions`` (where the hashed runs start) for each text column, and
    ``<column>_likeness`` for each of ``others``. Null texts count as empty.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[at : at + FRAME_ROWS] for b in batches for at in range(0, len(b), FRAME_ROWS)):
            found = {c: [winnow(t) for t in batch[c]] for c in [text, *others]}
            out = {f"{c}_fingerprint": [as_text(h) for h, _ in kept] for c, kept in found.items()}
            out |= {f"{c}_positions": [p.astype(np.int32) for _, p in kept] for c, kept in found.items()}
            out |= {f"{c}_likeness": [likeness(a, b) for (a, _), (b, _) in zip(found[text], found[c])] for c in others}
            yield pd.concat([batch[keep].reset_index(drop=True), pd.DataFrame(out)], axis=1)

    schema = [f"{c} {pairs.schema[c].dataType.simpleString()}" for c in keep]
    schema += [f"{c}_{kind}" for kind in ("fingerprint string", "positions array<int>") for c in [text, *others]] + [f"{c}_likeness double" for c in others]
    return pairs.select(*keep, text, *others).mapInPandas(run, ", ".join(schema))
