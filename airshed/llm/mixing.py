"""Interleaving of sources in proportion to target weights, by fair scheduling.

The text of each source is cut into blocks of equal size. In a round, source i
gets ``weight_i`` of the round's slots. Its j-th block may not start before
slot floor((j-1) * round / weight_i) and must end by slot
ceil(j * round / weight_i). Each slot goes to the block with the earliest
deadline among those released. So after any slot, every source has had its
exact share, give or take less than one block.

Sources end at different times. A source that cannot fill its part of a round
gives what it has, in proportion, and leaves; the others go on by their
weights. Every document is placed once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 100_000
#: Documents per bucket of the running totals within a source.
BUCKET_DOCS = 2_000


def _name(source: str) -> Column:
    """The source as a text that is never null: a null source is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def damped_weights(docs: DataFrame, source: str = "source", exponent: float = 0.5, slots: int = 1000) -> dict[str | None, int]:
    """Whole-number weights by source size to the power ``exponent``: small sources get more than their share."""
    sizes = {r[0]: max(1, r[1] or 0) ** exponent for r in docs.groupBy(source).agg(F.sum(F.length("text"))).collect()}
    return {s: max(1, round(slots * x / sum(sizes.values()))) for s, x in sizes.items()}


def plan_rounds(blocks: Mapping[str, int], weights: Mapping[str, int]) -> list[tuple[int, dict[str, int]]]:
    """How often to repeat which round: pairs of a number of rounds and the blocks per source in each.

    Full rounds follow the weights. Before a source leaves, one shorter round takes its rest.
    """
    left, plan = {s: n for s, n in sorted(blocks.items()) if n > 0}, []
    while left:
        if full := min(n // weights[s] for s, n in left.items()):
            plan.append((full, {s: weights[s] for s in left}))
            left = {s: n - full * weights[s] for s, n in left.items()}
        if last := {s: min(n, weights[s]) for s, n in left.items() if n}:
            plan.append((1, last))
        left = {s: n - last[s] for s, n in left.items() if n > last.get(s, 0)}
    return plan


#: Earliest deadline first over one round: the source number of every slot. ``shares`` has each source's blocks.
EARLIEST_DEADLINE_FIRST = """
aggregate(
  sequence(0, size - 1),
  named_struct('done', transform(shares, c -> 0L), 'slots', cast(array() as array<int>)),
  (state, slot) -> transform(
    array(array_min(transform(shares, (c, i) ->
      if(state.done[i] < c and state.done[i] * size div c <= slot,
         named_struct('deadline', ((state.done[i] + 1) * size + c - 1) div c, 'source', i), null)))),
    next -> named_struct(
      'done', transform(state.done, (n, i) -> if(i = next.source, n + 1, n)),
      'slots', array_append(state.slots, next.source)))[0],
  state -> state.slots)
"""


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, int] | None = None, key: str = "doc_id", source: str = "source", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Place every document: ``key``, ``source``, ``block``, ``slot``, ``release``, ``deadline`` and ``place``.

    Reading the documents by ``slot`` and then ``place`` gives the mixture.
    ``weights`` are whole blocks per round, by default ``damped_weights``; a
    source without a weight gets 1, and a null source counts as one source.
    Within a source documents come in a fixed pseudo-random order. A document
    belongs to the block in which it starts; an empty or null text counts as one
    character. The plan of rounds and its slots grow with the number of sources
    and the weights, not with the documents.
    """
    spark = docs.sparkSession
    given = {"" if s is None else f"={s}": max(1, int(w)) for s, w in (damped_weights(docs, source) if weights is None else weights).items()}
    buckets = max(1, docs.count() // BUCKET_DOCS)
    rows = docs.select(F.col(key), F.col(source), _name(source).alias("_source"), F.greatest(F.length("text"), F.lit(1)).alias("_n"), F.xxhash64(key).alias("_order"))
    rows = rows.withColumn("_n", F.coalesce("_n", F.lit(1)).cast("bigint")).withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    sums = rows.groupBy("_source", "_bucket").agg(F.sum("_n").alias("_sum"))
    before = sums.withColumn("_before", F.sum("_sum").over(Window.partitionBy("_source").orderBy("_bucket")) - F.col("_sum")).drop("_sum")
    running = Window.partitionBy("_source", "_bucket").orderBy("_order", key, "_n").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_within", F.sum("_n").over(running) - F.col("_n")).join(before, ["_source", "_bucket"])
    rows = rows.withColumn("place", F.col("_before") + F.col("_within")).withColumn("block", F.expr(f"place div {block_chars}L"))

    total = {r[0]: -(-r[1] // block_chars) for r in sums.groupBy("_source").agg(F.sum("_sum")).collect()}
    phases, segments, slot, used = [], [], 0, dict.fromkeys(total, 0)
    for phase, (times, shares) in enumerate(plan_rounds(total, {s: given.get(s, 1) for s in total})):
        size = sum(shares.values())
        phases.append((phase, size, list(shares), list(shares.values())))
        for s, share in shares.items():
            segments.append((s, phase, used[s], used[s] + times * share, share, slot, size))
            used[s] += times * share
        slot += times * size
    rounds = spark.createDataFrame(phases, "phase int, size bigint, names array<string>, shares array<bigint>")
    slots = rounds.select("phase", "names", F.posexplode(F.expr(EARLIEST_DEADLINE_FIRST)).alias("_slot", "_at"))
    slots = slots.select("phase", F.col("names")[F.col("_at")].alias("_source"), "_slot")
    slots = slots.withColumn("_nth", F.row_number().over(Window.partitionBy("phase", "_source").orderBy("_slot")) - 1)
    # At most two phases per source, with one row for each source still in it.
    parts = F.broadcast(spark.createDataFrame(segments, "_source string, phase int, _from bigint, _to bigint, _share bigint, _start bigint, _size bigint"))
    rows = rows.join(parts, "_source").where("block >= _from and block < _to").withColumn("_nth", F.expr("(block - _from) % _share"))
    rows = rows.withColumn("_start", F.expr("_start + (block - _from) div _share * _size")).join(slots, ["phase", "_source", "_nth"])
    return rows.select(
        key, source, "block", F.expr("_start + _slot").alias("slot"), F.expr("_start + _nth * _size div _share").alias("release"),
        F.expr("_start + ((_nth + 1) * _size + _share - 1) div _share").alias("deadline"), "place",
    )
