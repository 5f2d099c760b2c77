"""Order-dependent building blocks that stay distributed.

A window with no partition key (``row_number().over(Window.orderBy(...))``)
moves every row into one task, and a window partitioned by a hot key moves
that key's rows into one task. The operators here avoid both: rows are
range-partitioned on the ordering (so a hot group spans many partitions),
numbered or summed inside each partition, and corrected by a small table with
one row per partition (and group), whose size is bounded by the partition
count.

The range-partitioned rows feed two branches (the per-partition totals and
the rows themselves), so they are checkpointed: two separate range exchanges
would sample different split points and disagree about which row is in which
partition. A checkpoint also survives lost executors, and unlike cached rows it
is never matched with a later query over changed input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir


_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row number in its low 33 bits


def sequential_index(df: DataFrame, order: list, out_col: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add a 1-based position over the whole DataFrame in ``order``.

    Positions run 1..count without gaps. Rows tied on every ordering column
    get distinct positions in an arbitrary order, so make the ordering total
    when ties matter.
    """
    return index_from_ranged(ranged_rows(df, order, partitions), out_col)


def ranged_rows(df: DataFrame, order: list, partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, tagged with their
    partition and their row number inside it, and checkpointed (see above)."""
    ranged = (_range(df, partitions, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = (ranged.withColumn("_part", F.shiftright("_mid", 33))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    work_dir(df.sparkSession)
    return ranged.checkpoint()


def index_from_ranged(ranged: DataFrame, out_col: str = "position") -> DataFrame:
    """Turn per-partition row numbers into global positions."""
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    # offsets has one row per partition: a size bound known before running.
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(out_col, (F.col("_base") + F.col("_local") + 1).cast("bigint"))
            .drop("_mid", "_part", "_local", "_base"))


def grouped_prefix_sum(df: DataFrame, group_cols: list[str], order_cols: list, value_col: str,
                       out_col: str, partitions: int | None = None) -> DataFrame:
    """Add the sum of ``value_col`` over the earlier rows of each group (exclusive).

    Works when one group holds a large share of the rows: the group is split
    across range partitions, summed locally, and each piece is offset by the
    totals of the group's pieces in earlier partitions.
    """
    return prefix_aggregate(df, group_cols, order_cols, value_col, out_col, "sum", partitions)


def prefix_aggregate(df: DataFrame, group_cols: list[str], order_cols: list, value_col: str,
                     out_col: str, how: str = "sum", partitions: int | None = None) -> DataFrame:
    """Exclusive running ``sum`` or ``max`` of ``value_col`` within each group in order.

    For ``sum`` rows with no earlier value get 0; for ``max`` they get NULL.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    work_dir(df.sparkSession)
    ranged = (_range(df, partitions, *group_cols, *order_cols).withColumn("_part", F.spark_partition_id())
              .checkpoint())
    w_local = (Window.partitionBy("_part", *group_cols).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local", agg(value_col).over(w_local))
    totals = ranged.groupBy("_part", *group_cols).agg(agg(value_col).alias("_total"))
    w_seg = (Window.partitionBy(*group_cols).orderBy("_part") if group_cols else Window.orderBy("_part")
             ).rowsBetween(Window.unboundedPreceding, -1)
    seg = totals.select(*[F.col(c).alias(f"_g_{c}") for c in group_cols], F.col("_part").alias("_g_part"),
                        agg("_total").over(w_seg).alias("_base"))
    cond = reduce(lambda a, b: a & b,
                  [local[c].eqNullSafe(seg[f"_g_{c}"]) for c in group_cols] + [local["_part"] == seg["_g_part"]])
    joined = local.join(seg, cond)
    if how == "sum":
        value = F.coalesce(F.col("_base"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        value = F.greatest(F.col("_base"), F.col("_local"))
    return (joined.withColumn(out_col, value)
            .drop("_part", "_local", "_base", "_g_part", *[f"_g_{c}" for c in group_cols]))


def _range(df: DataFrame, partitions: int | None, *cols) -> DataFrame:
    """Range-partition on ``cols``; without an explicit count the session's
    shuffle partitions are used and adaptive execution may merge neighbouring
    ranges (which keeps them in order)."""
    return df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
