"""Contiguous shards of near-equal byte size.

Rows are put into one global order, spread over range partitions. Each partition reports its total
bytes; the running sum of those few totals gives every partition the bytes that lie before it, and a
running sum inside the partition then gives every row its place on the global byte axis. Cutting that
axis at equal targets yields shards that are contiguous in the order and differ by at most one
document. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weighyard.llm.frames import cut_lineage

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus one for its separator; a null text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def _assigned(df: DataFrame, shards: int, keys: list[str], size: str) -> DataFrame:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Rows that agree in all keys are interchangeable; a running id spreads a large run of them.
    spread = df.withColumn("__tie", F.monotonically_increasing_id())
    order = [*keys, "__tie"]
    placed = spread.repartitionByRange(n, *order).sortWithinPartitions(*order).drop("__tie")
    placed = placed.withColumn("__id", F.monotonically_increasing_id())
    placed = cut_lineage(placed.withColumn("__part", F.shiftright("__id", _PART_BITS)))

    # One row for each partition: a short table, whatever the number of documents.
    totals = placed.groupBy("__part").agg(F.sum(size).alias("__bytes"), F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "__part",
        F.coalesce(F.sum("__bytes").over(before), F.lit(0)).alias("__bytes_before"),
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__rows_before"),
        F.sum("__bytes").over(everything).alias("__all_bytes"),
    )
    inside = Window.partitionBy("__part").orderBy("__id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = placed.withColumn("__end", F.sum(size).over(inside)).join(F.broadcast(offsets), "__part")
    # The middle of a document decides, so a document that straddles a cut goes where most of it lies.
    twice_middle = 2 * (F.col("__bytes_before") + F.col("__end")) - F.col(size)
    shard = F.floor(twice_middle.cast("decimal(38,0)") * shards / (2 * F.col("__all_bytes"))).cast("int")
    return located.withColumns({
        "shard": F.least(shard, F.lit(shards - 1)),
        "__row": F.col("__rows_before") + F.col("__id").bitwiseAND(F.lit((1 << _PART_BITS) - 1)),
    }).drop("__part", "__id", "__end", "__bytes_before", "__rows_before", "__all_bytes")


def assign_shards(df: DataFrame, shards: int = 16, order_by=("doc_id",), size: str = "size") -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (the row's place in its shard, from 0, without gaps).

    Rows are ordered by `order_by`, nulls first. Shards are contiguous in that order and their sums of
    `size` (a positive whole number) differ from the equal target by less than one row. Columns named
    shard or slot are replaced. Rows that agree in all order keys may stand either way round. An empty
    table gives an empty result; a row larger than a target leaves the shards it covers empty.
    """
    placed = _assigned(df.drop("shard", "slot"), shards, list(order_by), size)
    first = placed.groupBy("shard").agg(F.min("__row").alias("__first"))  # at most `shards` rows
    return placed.join(F.broadcast(first), "shard").withColumn(
        "slot", (F.col("__row") - F.col("__first")).cast("bigint")).drop("__row", "__first")


def label_shards(df: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add `shard` to whole documents without moving their texts.

    Only keys and sizes are sorted; the first (key, checksum) of each shard becomes a cut, and each
    document compares itself with these few cuts. Rows equal in key and text share a shard.
    """
    def keys(frame_text: Column):
        return F.struct(F.col(key).alias("k"), F.crc32(F.coalesce(frame_text, F.lit(""))).alias("c"))

    narrow = df.select(keys(F.col(text)).alias("at"), byte_size(F.col(text)).alias("size"))
    cuts = [r["at"] for r in _assigned(narrow, shards, ["at"], "size").groupBy("shard").agg(
        F.struct(F.col("shard"), F.min("at").alias("at")).alias("cut")).select("cut.*").orderBy("shard").collect()]
    if not cuts:
        return df.withColumn("shard", F.lit(None).cast("int"))
    kind = dict(df.dtypes)[key]
    at = keys(F.col(text))
    passed = [(at >= F.struct(F.lit(c["k"]).cast(kind).alias("k"), F.lit(c["c"]).cast("bigint").alias("c"))).cast("int")
              for c in cuts[1:]]
    place = sum(passed, F.lit(0))
    return df.withColumn("shard", place.cast("int"))
