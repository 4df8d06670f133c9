"""Near-duplicate grouping by SimHash fingerprints and covering hash tables.

Two documents are linked when their 64-bit fingerprints differ in at most
``radius`` bits. Each of 2^(radius+1) - 1 tables looks at a different half of
the bits. The bit masks come from a linear code: whichever ``radius`` bits
differ, some table looks at none of them, so both fingerprints fall into the
same bucket there. No link is missed, and only bucket mates are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import stored

SEED = 42
#: Shingles of a text whose hashes are spread into bits at a time, to bound the memory of very long texts.
HASHED_TOGETHER = 1 << 16
#: A bucket with more fingerprints is not compared in one task; see ``_links_by_midpoint``.
BUCKET_IN_ONE_TASK = 4096


def simhash(text: str | None, shingle: int = 4) -> int:
    """Unsigned fingerprint of a text; 0 without words.

    Words are split at ASCII white space, with A-Z in lower case. Each run of
    ``shingle`` words (all words, if fewer) votes with the bits of its XXH64,
    and a bit is set by more than half of the votes.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    starts, ends, votes = starts[: len(words) - size + 1], ends[size - 1 :], np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHED_TOGETHER):
        some = slice(at, at + HASHED_TOGETHER)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[some].tolist(), ends[some].tolist())], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<u8")[0])


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """One mask per table, such that any ``radius`` bits are all outside some mask.

    Bit i carries a vector of radius + 1 bits. Table v looks at the bits whose
    vector has an odd overlap with v. ``radius`` vectors never span the space,
    so some v has an even overlap with all of them.
    """
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(bits)]
    return [sum((v & x).bit_count() % 2 << i for i, x in enumerate(vectors)) for v in range(1, 2 ** (radius + 1))]


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def fingerprints(docs: DataFrame, key: str = "doc_id", shingle: int = 4) -> DataFrame:
    """``key`` and its ``fingerprint`` as a signed 64-bit integer."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([simhash(t, shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({key: batch[key], "fingerprint": found})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInPandas(run, f"{key} {kind}, fingerprint bigint")


def _spanning_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the bucket's fingerprints exactly as all links together would."""
    rest, links = np.unique(np.asarray(members, np.int64)), []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= radius
            links += [(int(one), int(x)) for x in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def _links_by_midpoint(members: DataFrame, radius: int) -> DataFrame:
    """Links within very large buckets, without comparing their members in pairs.

    Two fingerprints at most ``radius`` apart have a common neighbour, at half
    that distance of one of them (rounded down) and of the other (rounded up).
    Each fingerprint visits all neighbours that near. All that meet at one are
    linked to the least of those at the lesser distance.
    """
    flips = {0}
    for _ in range((radius + 1) // 2):
        flips |= {f ^ 1 << b for f in flips for b in range(64)}
    met = members.select("fingerprint").distinct()
    met = met.select("fingerprint", F.explode(F.array(*[F.lit(_signed(f)) for f in sorted(flips)])).alias("flip"))
    met = met.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"), (F.bit_count("flip") <= radius // 2).alias("close"))
    least = met.groupBy("middle").agg(F.min(F.when(F.col("close"), F.col("fingerprint"))).alias("a"), F.count("*").alias("n")).where("n > 1")
    return met.join(least, "middle").select("a", F.col("fingerprint").alias("b")).where("a <> b").distinct()


def links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints within ``radius`` bits, enough to connect every linked group."""
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(_signed(m)).alias("m")) for i, m in enumerate(covering_masks(radius))])
    spread = prints.select("fingerprint", F.explode(masks).alias("t"))
    spread = spread.select("fingerprint", F.col("t.i").alias("table"), F.col("fingerprint").bitwiseAND(F.col("t.m")).alias("bucket"))
    sizes = spread.groupBy("table", "bucket").agg(F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
    sizes = stored(sizes.where("n > 1"), "buckets")
    two = sizes.where("n = 2").select("a", "b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)
    more = spread.join(sizes.where("n > 2").select("table", "bucket", "n"), ["table", "bucket"])

    @F.pandas_udf("array<struct<a bigint, b bigint>>")
    def connect(buckets: pd.Series) -> pd.Series:
        return buckets.map(lambda members: [{"a": a, "b": b} for a, b in _spanning_links(members, radius)])

    some = more.where(F.col("n") <= BUCKET_IN_ONE_TASK).groupBy("table", "bucket").agg(F.collect_list("fingerprint").alias("members"))
    some = some.select(F.explode(connect("members")).alias("link")).select("link.a", "link.b")
    found = two.union(some)
    large = sizes.where(F.col("n") > BUCKET_IN_ONE_TASK)
    if not large.isEmpty():
        found = found.union(_links_by_midpoint(more.where(F.col("n") > BUCKET_IN_ONE_TASK), radius))
    return found.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the least node of its group, ``root``, for every node of the edges ``a``, ``b``.

    Alternates two steps that each replace links by links to smaller nodes, until
    every node points at its group's least one. The number of steps grows with
    the logarithm of the longest path. Every step is checkpointed.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # A link is kept as (larger, smaller).
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (at := state(now)) != before:
        before = at
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        now = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = now.groupBy("a").agg(F.min("b").alias("m"))
        moved = now.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = moved.union(least.select("a", "m")).distinct().checkpoint()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the least key that a chain of links reaches. Documents
    without words, null texts included, have fingerprint zero and are linked
    like any others. A null key is ignored as a candidate for the least key.
    """
    prints = stored(fingerprints(docs, key, shingle), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("least")), "classes")
    groups = connected_components(links(classes, radius))
    classes = classes.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = classes.select("fingerprint", "root").join(least, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
