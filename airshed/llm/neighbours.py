"""Each row together with the next one in the order of a key."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Stands for a null key, which comes after all others.
_NONE = -(2**63)


def with_next(df: DataFrame, column: str, key: str = "doc_id") -> DataFrame:
    """Add ``next``: the value of ``column`` in the row with the next lower whole number ``key``; the last row gets the first one's.

    Rows with the same key stand in descending order of ``column``, and null keys
    are the lowest. A table of one row is its own neighbour.

    Rows are dealt out by ranges of keys, one per shuffle partition of the
    session; the driver holds only their bounds. The first row of each range also
    goes to the range before it, so no order over all rows is needed.
    """
    df = df.withColumn("_order", F.coalesce(F.col(key).cast("bigint"), F.lit(_NONE)))
    keys, ranges = df.select("_order"), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = keys.where(F.col("_order") != _NONE).approxQuantile("_order", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    cuts = -np.unique(np.array(found, np.float64).astype(np.int64))[::-1]

    @F.pandas_udf("int")
    def range_of(order: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, -order.to_numpy().astype(np.float64), side="right"), dtype="int32")

    ranged = df.withColumn("_range", range_of("_order"))
    heads = dict(sorted(ranged.groupBy("_range").agg(F.max("_order")).collect()))  # one per range
    before = dict(zip(heads.values(), [max(heads, default=0), *heads]))
    also = df.sparkSession.createDataFrame(list(before.items()), "_order bigint, _before int")
    # A range's first rows are guests in the range before; of those with the same key, the first in order is the neighbour.
    both = ranged.join(F.broadcast(also), "_order", "left").withColumn("_in", F.explode(F.array_compact(F.array(
        F.struct(F.col("_range").alias("r"), F.lit(False).alias("guest")), F.when(F.col("_before").isNotNull(), F.struct(F.col("_before").alias("r"), F.lit(True).alias("guest")))
    ))))
    order = Window.partitionBy("_in.r").orderBy("_in.guest", F.desc("_order"), F.desc_nulls_last(column))
    return both.withColumn("next", F.lead(column).over(order)).where(~F.col("_in.guest")).select(*[c for c in df.columns if c != "_order"], "next")
