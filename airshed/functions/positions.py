"""Consecutive 1-based positions in a total order, computed without a single-task window.

A ``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by the order, tagged with a
monotonically increasing id (partition index in the high bits, row index within
the partition in the low bits) and checkpointed, so the tags are fixed. The
per-partition row counts (one row per partition) give each partition its
offset, and the offsets are joined back by partition index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    within: Sequence[str] = (),
) -> DataFrame:
    """Append ``name``: the 1-based position of each row in ``order``.

    ``order`` should be a total order (ending in key columns), as every caller
    here makes it. Range partitioning cannot split rows with equal sort keys,
    so a total order is also what keeps the sort's partitions balanced.

    ``within`` restarts the numbering for each value of those columns (a
    partitioned rank); the groups are sorted first, so positions inside a group
    are the global position minus the group's first position.
    """
    within = list(within)
    full_order = [F.col(c).asc_nulls_last() for c in within] + list(order)
    tagged = df.orderBy(*full_order).withColumn("_rid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)

    part = F.shiftright(F.col("_rid"), _ROW_BITS)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    tagged = tagged.withColumn("_part", part).withColumn("_local", local)

    # One row per partition of the sort: bounded by the partition count.
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(
        "_global", F.col("_offset") + F.col("_local") + F.lit(1)
    )
    if within:
        # One row per group, the first global position of each. Groups are few (a metric, a model), their rows many.
        firsts = ranked.groupBy(*within).agg(F.min("_global").alias("_first"))
        ranked = ranked.join(F.broadcast(firsts), within, "inner").withColumn(
            name, F.col("_global") - F.col("_first") + F.lit(1)
        )
    else:
        ranked = ranked.withColumn(name, F.col("_global"))
    return ranked.drop("_rid", "_part", "_local", "_offset", "_global", "_first")
