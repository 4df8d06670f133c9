"""Reversible removal of lines that many documents repeat.

The index keeps one reference per document and distinct line, exact counts of
references per line, and, per shard of the lines' hashes, a cuckoo filter of the
lines that enough documents hold. Documents can be added and deleted at any
time: counts go up and down, and lines enter and leave the filters, because a
cuckoo filter, unlike a Bloom filter, can forget.

To clean documents, their references pass the filter of their shard first. Only
the few that it lets through are looked up in the exact counts, so a false hit
of a filter never drops a line.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.common import stored

MIN_CHARS = 40
MIN_DOCS = 5
SHARDS = 256
#: References of one shard go to this many tasks, each with a copy of the shard's filter.
SALTS = 8
_SPACE = b" \t\n\x0b\x0c\r"


class CuckooFilter:
    """A set of 64-bit hashes that can forget members, as 16-bit marks in buckets of four.

    ``contains`` may err for about one absent hash in 8,000 and never for a member.
    """

    def __init__(self, table: np.ndarray | None = None):
        self.table = np.zeros((1, 4), np.uint16) if table is None else table

    @classmethod
    def from_bytes(cls, raw: bytes | None) -> CuckooFilter:
        return cls(np.frombuffer(raw, np.uint16).reshape(-1, 4).copy() if raw else None)

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mark and the two possible buckets of each hash."""
        hashes = np.asarray(hashes, np.int64).view(np.uint64)
        marks = (hashes >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        # The lowest bits are the same all over a shard, so they cannot choose the bucket.
        first = (hashes >> np.uint64(16) & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket, marks):
        return bucket ^ (np.asarray(marks, np.int64) * 0x5BD1E995 & (len(self.table) - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(hashes)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Add hashes that are not members yet; False if there is no room, and the filter must be rebuilt larger."""
        for mark, *places in zip(*(x.tolist() for x in self._places(hashes))):
            for step in range(500):
                bucket = places[step % 2] if step < 2 else bucket
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
                if step:
                    slot = (step * 7 + mark) % 4
                    mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
                    bucket = int(self._other(bucket, mark))
            else:
                return False
        return True

    def delete(self, hashes: np.ndarray) -> None:
        """Forget hashes that are members."""
        for mark, *places in zip(*(x.tolist() for x in self._places(hashes))):
            for bucket in places:
                if len(slots := np.flatnonzero(self.table[bucket] == mark)):
                    self.table[bucket, slots[0]] = 0
                    break

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        size = 1 << max(0, int(np.ceil(np.log2(max(1, len(hashes)) / 3))))
        while not (made := cls(np.zeros((size, 4), np.uint16))).insert(hashes):
            size *= 2
        return made


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """The line without outer ASCII white space and with A-Z in lower case; None if it is too short to count."""
    line = line.strip(_SPACE)
    if len(line) < min_chars or len(line) - sum(0x80 <= b < 0xC0 for b in line if b >= 0x80) < min_chars:
        return None
    return line.lower()


def _hashes(text: str | None, min_chars: int) -> list[bytes | None]:
    """A 128-bit hash per line; None for lines that never count."""
    keys = (line_key(x, min_chars) for x in (text or "").encode("utf-8", "replace").split(b"\n"))
    return [k and xxhash.xxh3_128_digest(k) for k in keys]


def line_references(docs: DataFrame, key: str = "doc_id", min_chars: int = MIN_CHARS, shards: int = SHARDS) -> DataFrame:
    """One row per document and distinct counted line: ``key``, ``shard`` and the line's hash ``hi``, ``lo``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(set(_hashes(t, min_chars)) - {None}) for t in batch["text"]]
            halves = np.frombuffer(b"".join(x for f in found for x in f), ">i8").astype(np.int64).reshape(-1, 2)
            keys = batch[key].repeat([len(f) for f in found]).reset_index(drop=True)
            yield pd.DataFrame({key: keys, "shard": (halves[:, 0] % shards).astype(np.int32), "hi": halves[:, 0], "lo": halves[:, 1]})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").where(F.col(key).isNotNull()).mapInPandas(run, f"{key} {kind}, shard int, hi bigint, lo bigint")


@dataclass(frozen=True)
class LineIndex:
    """References, counts and filters of the documents added so far. Every change returns a new index."""

    key: str
    min_chars: int
    min_docs: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, key: str = "doc_id", key_type: str = "bigint", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> LineIndex:
        return cls(
            key, min_chars, min_docs,
            spark.createDataFrame([], f"{key} {key_type}, shard int, hi bigint, lo bigint"),
            spark.createDataFrame([], f"shard int, hi bigint, lo bigint, n_docs bigint, last {key_type}"),
            spark.createDataFrame([], "shard int, filter binary"),
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Count the lines of ``docs``, whose keys must be new to the index. Rows without a key are ignored."""
        added = stored(line_references(docs, self.key, self.min_chars).distinct(), "references")
        new = added.groupBy("shard", "hi", "lo").agg(F.count("*").alias("n_docs"), F.max(self.key).alias("last"))
        counts = self.counts.withColumn("was", F.col("n_docs")).unionByName(new.withColumn("was", F.lit(0).cast("bigint")))
        counts = counts.groupBy("shard", "hi", "lo").agg(F.sum("n_docs").alias("n_docs"), F.max("last").alias("last"), F.sum("was").alias("was"))
        return self._changed(self.references.unionByName(added), counts)

    def delete(self, keys: DataFrame) -> LineIndex:
        """Take back the lines of the documents whose keys ``keys`` lists, as if they had never been added."""
        keys = keys.select(self.key).distinct()
        gone = self.references.join(keys, self.key, "left_semi").groupBy("shard", "hi", "lo").agg(F.count("*").alias("fewer"))
        rest = stored(self.references.join(keys, self.key, "left_anti"), "references")
        line = ["shard", "hi", "lo"]
        last = rest.join(gone, line, "left_semi").groupBy(line).agg(F.max(self.key).alias("still"))
        counts = self.counts.join(gone, line, "left").join(last, line, "left").select(
            *line, (F.col("n_docs") - F.coalesce("fewer", F.lit(0))).alias("n_docs"),
            F.when(F.col("fewer").isNull(), F.col("last")).otherwise(F.col("still")).alias("last"), F.col("n_docs").alias("was"),
        )
        return self._changed(rest, counts)

    def _changed(self, references: DataFrame, counts: DataFrame) -> LineIndex:
        """Store new counts, and let the lines that crossed the limit enter or leave the filters."""
        limit = F.lit(self.min_docs)
        counts = stored(counts, "counts")
        crossed = counts.select("shard", "hi", (F.col("n_docs") >= limit).alias("now"), (F.col("was") >= limit).alias("before"))
        crossed = crossed.where("now <> before")
        full = counts.where(F.col("n_docs") >= limit).select("shard", "hi")

        def update(key: tuple, old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
            kept = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) else None
            kept and kept.delete(changes["hi"][~changes["now"]].to_numpy(np.int64))
            enter = changes["hi"][changes["now"]].to_numpy(np.int64)
            if kept is None:
                kept = CuckooFilter.of(enter)
            elif not kept.insert(enter):
                return pd.DataFrame({"shard": [key[0]], "filter": [None]})
            return pd.DataFrame({"shard": [key[0]], "filter": [kept.to_bytes()]})

        def rebuild(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"shard": [key[0]], "filter": [CuckooFilter.of(members["hi"].to_numpy(np.int64)).to_bytes()]})

        filters = stored(self.filters.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInPandas(update, "shard int, filter binary"), "filters")
        outgrown = full.join(filters.where("filter is null").select("shard"), "shard").groupBy("shard").applyInPandas(rebuild, "shard int, filter binary")
        counts = counts.where("n_docs > 0").drop("was")
        return LineIndex(self.key, self.min_chars, self.min_docs, references, counts, filters.where("filter is not null").union(outgrown))

    def repeated(self) -> DataFrame:
        """References to drop: lines in at least ``min_docs`` documents, except in the greatest key that holds them."""
        schema = self.references.schema
        salted = self.references.withColumn("filter", F.lit(None).cast("binary")).withColumn("salt", F.pmod(F.xxhash64(self.key), F.lit(SALTS)).cast("int"))
        copies = self.filters.select("shard", "filter", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
        names = schema.names

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Rows come by shard, each shard's filter first.
            held, at = None, None
            for batch in batches:
                shards = batch["shard"].to_numpy()
                head = batch["filter"].is_valid().to_numpy(zero_copy_only=False)
                start = np.flatnonzero(head | np.r_[True, np.diff(shards) != 0])
                for a, b in zip(start.tolist(), [*start[1:].tolist(), len(shards)]):
                    if head[a]:
                        held, at = CuckooFilter.from_bytes(batch["filter"][a].as_py()), shards[a]
                        a += 1
                    if a < b and shards[a] == at:
                        part = batch.slice(a, b - a).select(names)
                        yield part.filter(pa.array(held.contains(part["hi"].to_numpy())))

        rows = salted.unionByName(copies, allowMissingColumns=True).repartition("shard", "salt")
        rows = rows.sortWithinPartitions("shard", "salt", F.col("filter").isNull()).select(*names, "filter")
        hits = rows.mapInArrow(probe, schema)
        exact = self.counts.where(F.col("n_docs") >= self.min_docs).select("hi", "lo", "last")
        return hits.join(exact, ["hi", "lo"]).where(F.col(self.key) != F.col("last")).select(self.key, "hi", "lo")

    def clean(self, docs: DataFrame) -> DataFrame:
        """One row per row of ``docs``: ``key``, ``n_lines``, ``n_dropped`` and the text that stays, ``kept``.

        ``docs`` must be in the index; others keep every line. A null or empty
        text is one empty line. Equal lines of one document share their fate.
        """
        line = F.concat(*[F.unhex(F.lpad(F.hex(c), 16, "0")) for c in ("hi", "lo")])
        drops = self.repeated().groupBy(F.col(self.key).alias("_key")).agg(F.collect_list(line).alias("_drop"))
        min_chars, key = self.min_chars, self.key

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = []
                for text, drop in zip(batch["text"], batch["_drop"]):
                    text = text or ""
                    lines, n = text.split("\n"), 0
                    if drop is not None and len(drop):
                        gone = set(map(bytes, drop))
                        kept = [x for x, h in zip(lines, _hashes(text, min_chars)) if h not in gone]
                        text, n = "\n".join(kept), len(lines) - len(kept)
                    out.append((len(lines), n, text))
                yield pd.concat([batch[[key]].reset_index(drop=True), pd.DataFrame(out, columns=["n_lines", "n_dropped", "kept"])], axis=1)

        rows = docs.select(key, "text").join(drops, F.col(key) == F.col("_key"), "left").select(key, "text", "_drop")
        kind = docs.schema[key].dataType.simpleString()
        return rows.mapInPandas(run, f"{key} {kind}, n_lines bigint, n_dropped bigint, kept string")


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Index ``docs`` and clean them in one go; see ``LineIndex.clean``."""
    kind = docs.schema[key].dataType.simpleString()
    return LineIndex.empty(docs.sparkSession, key, kind, min_chars, min_docs).insert(docs).clean(docs)
