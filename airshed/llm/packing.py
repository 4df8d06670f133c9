"""Packing tokenized documents into sequences of a fixed length.

At most two pieces longer than a third of a sequence fit into one, so these are
matched greedily: each takes the longest partner that fits. The shorter pieces
then go, longest first, where they leave the least room.

How pieces can be placed depends only on how many there are of each length. That
table has at most one row per length, whatever the size of the corpus, so one
small plan covers all documents. It says, for every length, which sequences the
first, second and further pieces of that length belong to; Spark numbers the
pieces, looks their places up and puts the sequences together.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.common import stored
from airshed.llm.token_store import text_encoder

#: Texts that are encoded together.
BATCH_TEXTS = 256
PLAN = "length int, first bigint, last bigint, sequence bigint, each int, at int"


class _Plan:
    """Sequences being filled. Those with equal room, next to each other, are one group."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int, int, int, int]] = []
        self.placed: dict[int, int] = defaultdict(int)
        self.rooms: list[int] = []
        self.groups: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def put(self, length: int, first: int, size: int, room: int, each: int) -> int:
        """Put ``each`` pieces of ``length`` into each of ``size`` sequences from ``first``; returns the room left."""
        done = self.placed[length]
        self.runs.append((length, done, done + size * each, first, each, self.capacity - room))
        self.placed[length] = done + size * each
        return room - each * length

    def leave(self, room: int, first: int, size: int) -> None:
        if room and size:
            if not self.groups[room]:
                insort(self.rooms, room)
            self.groups[room].append((first, size))

    def open(self, size: int) -> int:
        self.sequences += size
        return self.sequences - size

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        """Take the group with the least room that still holds ``length``."""
        at = bisect_left(self.rooms, length)
        if at == len(self.rooms):
            return None
        room = self.rooms[at]
        group = self.groups[room].pop()
        if not self.groups[room]:
            self.rooms.pop(at)
        return room, *group


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where ``counts[length]`` pieces of each length go.

    Returns rows (length, first, last, sequence, each, at): of the pieces of
    ``length``, numbers ``first`` up to ``last`` go to consecutive sequences from
    ``sequence``, ``each`` in every one, side by side from offset ``at``.
    """
    plan, left = _Plan(capacity), dict(counts)
    large = sorted(n for n in left if 3 * n > capacity)
    for one in reversed(large):
        while left[one]:
            fits = bisect_left(large, min(one, capacity - one) + 1)
            other = next((n for n in reversed(large[:fits]) if left[n] > (n == one)), None)
            size = left[one] if other is None else left[one] // 2 if other == one else min(left[one], left[other])
            first = plan.open(size)
            room = plan.put(one, first, size, capacity, 2 if other == one else 1)
            left[one] -= size
            if other is not None:
                room = room if other == one else plan.put(other, first, size, room, 1)
                left[other] -= size
            plan.leave(room, first, size)
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            found = plan.tightest(length)
            if not found:
                size = -(-left[length] // (capacity // length))
                found = capacity, plan.open(size), size
            room, first, size = found
            each = min(room // length, left[length])
            full = min(size, left[length] // each)
            plan.leave(plan.put(length, first, full, room, each), first, full)
            plan.leave(room, first + full, size - full)
            left[length] -= full * each
    return plan.runs


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str) -> DataFrame:
    """The documents' ids in pieces of at most ``capacity``; ``nth`` counts the pieces of equal length in a ``part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = text_encoder(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        width = "<u2" if max(end_id, encoder.tokenizer.get_vocab_size()) < 1 << 16 else "<u4"
        for batch in batches:
            for begin in range(0, batch.num_rows, BATCH_TEXTS):
                some = batch.slice(begin, BATCH_TEXTS)
                row, start, length, ids = [], [], [], []
                for at, found in enumerate(encoder.encode([t or "" for t in some.column(1).to_pylist()])):
                    found = np.append(found, end_id).astype(width)
                    cuts = [0, *range((len(found) - 1) % capacity + 1, len(found) + 1, capacity)]
                    row += [at] * (len(cuts) - 1)
                    start += cuts[:-1]
                    length += np.diff(cuts).tolist()
                    ids += [found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                nth = pd.Series(length).groupby(length).cumcount().to_numpy() + seen[length]
                np.add.at(seen, length, 1)
                piece = pd.Series(row).groupby(row).cumcount()
                columns = [some.column(0).take(pa.array(row)), *(pa.array(c, t) for c, t in ((piece, pa.int32()), (start, pa.int64()), (length, pa.int32()), (ids, pa.binary()), (np.full(len(row), part), pa.int32()), (nth, pa.int64())))]
                yield pa.RecordBatch.from_arrays(columns, names=["_key", "piece", "start", "length", "ids", "part", "nth"])
        encoder.forget()  # the worker lives on, and its next task may need the memory

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("_key"), "text").mapInArrow(run, f"_key {kind}, piece int, start bigint, length int, ids binary, part int, nth bigint")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, key: str = "doc_id") -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` tokens; one row per sequence.

    A document's ids end with ``end_id``. Longer documents are cut into pieces of
    ``capacity`` tokens, the first of which may be shorter. Returns
    ``sequence_id``, ``n_tokens``, ``ids`` (little-endian, two bytes each if all
    ids of the tokenizer fit, else four) and ``pieces`` with their ``offset`` in
    the sequence, ``length``, ``key``, ``piece`` number and ``start`` in the
    document. A null text is empty; null and repeated keys count as documents of
    their own. An empty table gives no sequences.
    """
    pieces = stored(_pieces(docs, tokenizer, end_id, capacity, key), "pieces", compression="zstd")
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    parts = stored(parts.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")), "piece-lengths")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most one row per length
    plan = docs.sparkSession.createDataFrame(plan_sequences(counts, capacity), PLAN)
    placed = pieces.join(parts.drop("n"), ["length", "part"]).withColumn("nth", F.col("nth") + F.col("before"))
    # The plan has a few rows for each pair of a length and a room, so its size is bounded by the capacity.
    placed = placed.join(F.broadcast(plan), "length").where((F.col("nth") >= F.col("first")) & (F.col("nth") < F.col("last")))
    turn = F.col("nth") - F.col("first")
    placed = placed.select(
        (F.col("sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"),
        F.struct((F.col("at") + turn % F.col("each") * F.col("length")).cast("int").alias("offset"), "length", F.col("_key").alias("key"), "piece", "start", "ids").alias("p"),
    )
    rows = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list("p")).alias("p"))
    joined = F.aggregate("p", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"]))
    total = F.aggregate("p", F.lit(0), lambda n, p: n + p["length"])
    return rows.select("sequence_id", total.alias("n_tokens"), joined.alias("ids"), F.transform("p", lambda p: p.dropFields("ids")).alias("pieces"))


def read_pieces(sequences: DataFrame) -> DataFrame:
    """The pieces of all sequences: ``key``, ``piece``, ``start``, ``length``, ``sequence_id``, ``offset`` and ``ids`` as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, ids = batch.column("pieces").flatten(), []
            for whole, total, of in zip(batch.column("ids").to_pylist(), batch.column("n_tokens").to_pylist(), np.split(*_ends(batch.column("pieces"), pieces))):
                tokens = np.frombuffer(whole, f"<u{len(whole) // total}").astype("<u4")
                ids += [tokens[at : at + n].tobytes() for at, n in of]
            columns = [pieces.field(c) for c in fields[:-1]]
            sequence = batch.column("sequence_id").take(pc.list_parent_indices(batch.column("pieces")))
            yield pa.RecordBatch.from_arrays([*columns, sequence, pa.array(ids, pa.binary())], names=[*fields[:-1], "sequence_id", "ids"])

    kinds = sequences.schema["pieces"].dataType.elementType
    fields = ["key", "piece", "start", "length", "offset", "ids"]
    schema = ", ".join(f"{c} {kinds[c].dataType.simpleString()}" for c in fields[:-1])
    return sequences.select("n_tokens", "ids", "pieces", "sequence_id").mapInArrow(run, f"{schema}, sequence_id bigint, ids binary")


def _ends(lists: pa.ListArray, pieces: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Offset and length of each piece, and where the pieces of the next sequence begin."""
    spans = np.stack([pieces.field(c).to_numpy() for c in ("offset", "length")], axis=1)
    return spans, np.cumsum(pc.list_value_length(lists).to_numpy())[:-1]
