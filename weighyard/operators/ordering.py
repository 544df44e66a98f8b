"""Consecutive row numbers over a sorted table without funnelling it through one task.

A global `row_number()` window moves every row into a single partition. Instead the rows are
range-partitioned and sorted by the order keys, each row gets its position inside its partition,
and a table of per-partition counts (one row per partition and group, so bounded by the
partition count times the number of groups) turns positions into global numbers. The sorted
table is checkpointed first, so both passes see the same partitioning even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighyard.sources.storage import ensure_checkpoint_dir

_PART_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def number_rows(df: DataFrame, order_by, partition_by=(), name: str = "seq", start: int = 1,
                num_partitions: int | None = None) -> DataFrame:
    """Add `name`: the 1-based (or `start`-based) position of each row within its `partition_by`
    group when rows are ordered by `order_by`. The order must be total for numbers to be stable.
    """
    groups = list(partition_by)
    keys = [F.col(c) if isinstance(c, str) else c for c in groups] + [
        F.col(c) if isinstance(c, str) else c for c in order_by]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ordered = ordered.withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumns({
        "_part": F.shiftright("_mid", _PART_BITS),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _PART_BITS) - 1)),
    }).drop("_mid")
    ensure_checkpoint_dir(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # _pos counts rows of all groups in the partition; subtract the rows of earlier groups there.
    first_pos = ordered.groupBy(*groups, "_part").agg(F.min("_pos").alias("_first"))
    numbered = ordered.join(F.broadcast(offsets.join(first_pos, [*groups, "_part"])), [*groups, "_part"])
    return numbered.withColumn(
        name, (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(start)).cast("bigint")
    ).drop("_part", "_pos", "_offset", "_first")
