"""Mixing sources to token targets by entropy balancing.

Of all document rates that give each source its target of tokens, entropy balancing picks the ones
closest (in relative entropy) to a common base rate. The optimum has the form

    rate = min(most, base * exp(tilt[source] * tokens / scale[source]))

so only one number a source has to be found. It maximises a concave dual whose gradient is "tokens
taken minus target"; Newton steps solve it, and each step is one Spark aggregation over the counts of
documents by source and size. Rates become whole copies through a hash of the document: the copy is
given when the hash falls under the fractional part, shifted by a threshold that is chosen so that the
source meets its target to within half a small document.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighyard.llm.frames import cut_lineage

_BINS = 1024
_NEWTON_STEPS = 60


@dataclass
class SourcePlan:
    """What the mix does with one source."""

    source: str | None
    size: int
    target: float
    documents: int = 0
    tilt: float = 0.0
    scale: float = 1.0
    large: float = 0.0  # documents above this size keep the first threshold
    shift_large: float = 0.0
    shift_small: float = 0.0


def share_targets(sizes: dict, weights=(3, 1, 2), total_share: float = 1.5, most: float = 2.0) -> dict:
    """Target of each source: total_share of all sizes dealt out by weight, sources in code-point order
    with null last and the weights repeating. A target stops at `most` times the source's size, and the
    excess is dealt out again by weight among the others until none is above."""
    order = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = dict(zip(order, itertools.cycle(weights)))
    left, open_sources, targets = total_share * sum(sizes.values()), list(order), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if weight[s] * unit >= most * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_sources}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
            open_sources.remove(s)
    return targets


def _param_table(spark, plans: list[SourcePlan]) -> DataFrame:
    rows = [(p.source, *map(float, (p.size, p.target, p.tilt, p.scale, p.large, p.shift_large, p.shift_small))) for p in plans]
    return spark.createDataFrame(rows, "__source string, __source_size double, __target double, __tilt double, "
                                       "__scale double, __large double, __shift_large double, __shift_small double")


def _with_params(df: DataFrame, plans: list[SourcePlan], source: str) -> DataFrame:
    """One row for each source, so the broadcast side is as small as the list of sources."""
    params = F.broadcast(_param_table(df.sparkSession, plans))
    return df.join(params, df[source].eqNullSafe(params["__source"])).drop("__source")


def _rate(size: Column, base: float, most: float) -> Column:
    tilted = F.lit(base) * F.exp(F.least(F.col("__tilt") * size / F.col("__scale"), F.lit(50.0)))
    return F.least(F.lit(most), tilted)


def _solve_tilts(counts: DataFrame, plans: list[SourcePlan], base: float, most: float) -> None:
    """Newton's method on the dual, one coordinate a source (their constraints share no document). A
    step that leaves the bracket known to hold the root is replaced by its middle."""
    size = F.col("size").cast("double")
    bracket = {p.source: [-math.inf, math.inf] for p in plans}
    open_plans = [p for p in plans if p.size > 0]
    for p in open_plans:
        p.scale = p.size / p.documents
    for p in [p for p in open_plans if p.target >= most * p.size * (1 - 1e-12)]:
        p.tilt = 1e9  # every document at the cap
        open_plans.remove(p)
    for _ in range(_NEWTON_STEPS):
        if not open_plans:
            break
        taken = F.col("n") * size * _rate(size, base, most)
        below = _rate(size, base, most) < most
        steps = {r["source"]: r for r in _with_params(counts, open_plans, "source").groupBy("source").agg(
            F.sum(taken).alias("taken"),
            F.sum(F.when(below, taken * size / F.col("__scale")).otherwise(0.0)).alias("slope")).collect()}
        still = []
        for p in open_plans:
            gap, slope = steps[p.source]["taken"] - p.target, steps[p.source]["slope"]
            if abs(gap) <= 1e-9 * p.target:
                continue
            low, high = bracket[p.source]
            low, high = (low, p.tilt) if gap > 0 else (p.tilt, high)
            bracket[p.source] = [low, high]
            step = p.tilt - gap / slope if slope > 0 else math.inf
            if not low < step < high or abs(step - p.tilt) > 4:
                if math.isinf(low) or math.isinf(high):
                    step = p.tilt + (4 if gap < 0 else -4) * (1 + abs(p.tilt))
                else:
                    step = (low + high) / 2
            if step != p.tilt:
                p.tilt = step
                still.append(p)
        open_plans = still
    for p in plans:
        p.tilt = float(f"{p.tilt:.9g}")  # the order in which doubles are summed must not show in a rerun


def _whole_and_margin(size: Column, dice: Column, base: float, most: float) -> tuple[Column, Column]:
    """Copies given in any case, and how far the document is from one more: it gets that copy when its
    margin lies under the source's threshold."""
    rate = _rate(size.cast("double"), base, most)
    whole = F.greatest(F.ceil(rate) - 1, F.lit(0))
    return whole, dice - (rate - whole)


def _threshold(rows: DataFrame, wanted: dict) -> dict:
    """For each source the threshold at which the sizes of rows with a lower margin come nearest to the
    wanted sum. Each pass splits one bin of margins into finer ones; only sums by bin leave Spark's
    tasks, and one row a source reaches the driver."""
    from pyspark.sql import Window

    spark = rows.sparkSession
    state = {s: (-1.0, 2.0, w) for s, w in wanted.items()}  # start and width of the open bin, sum still wanted
    for _ in range(4):
        table = spark.createDataFrame([(s, *map(float, v)) for s, v in state.items()],
                                      "__s string, __from double, __width double, __want double")
        inside = rows.join(F.broadcast(table), rows["source"].eqNullSafe(table["__s"])).withColumn(
            "bin", F.floor((F.col("margin") - F.col("__from")) / F.col("__width") * _BINS)
        ).where(F.col("bin").between(0, _BINS - 1))
        sums = inside.groupBy("source", "bin", "__want").agg(F.sum("size").alias("words"))
        run = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        crossing = (sums.withColumn("upto", F.sum("words").over(run)).where(F.col("upto") > F.col("__want"))
                    .groupBy("source").agg(F.min(F.struct("bin", "upto", "words")).alias("at")))
        found = {r["source"]: r["at"] for r in crossing.collect()}
        for s, (start, width, want) in list(state.items()):
            if s in found:
                at = found[s]
                state[s] = (start + width * at["bin"] / _BINS, width / _BINS, want - (at["upto"] - at["words"]))
            else:  # all rows of the open bin fit
                state[s] = (start + width, width / _BINS, want)
    # The last bin holds a single document as a rule: take it if that is nearer.
    last = spark.createDataFrame([(s, *map(float, v)) for s, v in state.items()],
                                 "__s string, __from double, __width double, __want double")
    rest = {r["source"]: r["words"] for r in rows.join(F.broadcast(last), rows["source"].eqNullSafe(last["__s"])).where(
        (F.col("margin") >= F.col("__from")) & (F.col("margin") < F.col("__from") + F.col("__width"))
    ).groupBy("source").agg(F.sum("size").alias("words")).collect()}
    return {s: start + (width if rest.get(s, 0) / 2 < want else 0.0) for s, (start, width, want) in state.items()}


def plan_mix(docs: DataFrame, weights=(3, 1, 2), total_share: float = 1.5, most: int = 2, source: str = "source",
             size: str = "__size", dice_column: str = "__dice") -> list[SourcePlan]:
    """Plan the mix of `docs`: each row has a source, a size in tokens and a uniform number in [0, 1) that
    the document alone decides. The result has one entry a source; an empty table gives none."""
    docs = cut_lineage(docs.select(F.col(source).alias("source"), F.col(size).alias("size"), F.col(dice_column).alias("dice")))
    counts = cut_lineage(docs.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    found = {r["source"]: r for r in docs.groupBy("source").agg(
        F.sum("size").alias("size"), F.count_if(F.col("size") > 0).alias("n")).collect()}
    targets = share_targets({s: r["size"] for s, r in found.items()}, weights, total_share, most)
    plans = [SourcePlan(s, r["size"], targets[s], r["n"]) for s, r in found.items()]
    _solve_tilts(counts, plans, total_share, most)

    def taken_by(frame: DataFrame) -> dict:
        return {r["source"]: r["w"] or 0 for r in frame.groupBy("source").agg(F.sum("w").alias("w")).collect()}

    for p in plans:
        p.large = p.target / 100
    size = F.col("size")
    whole, margin = _whole_and_margin(size, F.col("dice"), total_share, most)
    rows = cut_lineage(_with_params(docs.where("size > 0"), plans, "source").select(
        "source", "size", "__large", whole.alias("whole"), margin.alias("margin")))
    sure = taken_by(rows.select("source", (F.col("whole") * size).alias("w")))
    first = _threshold(rows, {p.source: p.target - sure.get(p.source, 0) for p in plans})
    for p in plans:
        p.shift_large = p.shift_small = first[p.source]
    # Large documents keep that threshold; the small ones make up for what it misses.
    shifts = F.broadcast(_param_table(docs.sparkSession, plans).select("__source", "__shift_large"))
    large = rows.where("size > __large").join(shifts, F.col("source").eqNullSafe(F.col("__source")))
    extra = taken_by(large.select("source", F.when(F.col("margin") < F.col("__shift_large"), size).otherwise(0).alias("w")))
    small = rows.where("size <= __large")
    second = _threshold(small, {p.source: p.target - sure.get(p.source, 0) - extra.get(p.source, 0) for p in plans})
    for p in plans:
        p.shift_small = second[p.source]
    return plans


def dice(*keys: Column) -> Column:
    """A uniform number in [0, 1) that the keys alone decide."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def apply_mix(docs: DataFrame, plans: list[SourcePlan], source: str = "source", size: str = "__size",
              dice_column: str = "__dice", total_share: float = 1.5, most: int = 2) -> DataFrame:
    """Add `copies` (0 to most), `source_size` and `target` to each document. Documents without tokens
    are neither needed nor dropped by any target: they get one copy. No text is moved. Columns of those
    three names are replaced."""
    whole, margin = _whole_and_margin(F.col(size), F.col(dice_column), total_share, most)
    shift = F.when(F.col(size) > F.col("__large"), F.col("__shift_large")).otherwise(F.col("__shift_small"))
    copies = F.when(F.col(size) <= 0, F.lit(1)).otherwise(
        F.least(whole + (margin < shift).cast("int"), F.lit(most))).cast("int")
    return _with_params(docs, plans, source).withColumns({
        "copies": copies, "source_size": F.col("__source_size").cast("bigint"), "target": F.col("__target"),
    }).drop("__source_size", "__target", "__tilt", "__scale", "__large", "__shift_large", "__shift_small")
