"""Name problems that split or merge report rows: material spelling variants and customer names
shared by several customer numbers or misspelt."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """Unicode case folding, outer white space removed, inner runs of white space as one space."""
    return names.map(lambda s: None if s is None else " ".join(s.casefold().split()))


def material_name_variants(records: DataFrame) -> DataFrame:
    """Exact material descriptions whose normalized form is shared with another exact description.

    Rows are counted per exact description first, so the Python normalization runs once per
    distinct description (an Arrow batch per task), never per shipment.
    """
    per_description = (
        records.where(F.col("tedlr_material_description").isNotNull())
        .groupBy(F.col("tedlr_material_description").alias("description"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    normalized = per_description.withColumn("normalized", normalize_name("description"))
    spellings = Window.partitionBy("normalized")
    return (
        normalized.withColumn("spellings", F.count(F.lit(1)).over(spellings))
        .where(F.col("spellings") >= 2)
        .select("normalized", "description", "n_rows")
    )


def customer_name_collisions(records: DataFrame) -> DataFrame:
    """(name, number) pairs of customer names used by two or more customer numbers."""
    pairs = (
        records.where(F.col("tedlr_customer_name").isNotNull() & F.col("tedlr_customer_no").isNotNull())
        .groupBy(F.col("tedlr_customer_name").alias("customer"), F.col("tedlr_customer_no").alias("customer_no"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    numbers = pairs.groupBy("customer").agg(F.count(F.lit(1)).alias("numbers")).where(F.col("numbers") >= 2)
    return pairs.join(numbers, "customer").select("customer", "customer_no", "numbers", "n_rows")


def customer_name_matches(shipments: DataFrame) -> DataFrame:
    """Pairs of customer names that are one typing error apart: a character added, left out or replaced, or two
    neighbours swapped. Case and white space at the ends or repeated are no difference.

    Columns: name_a and name_b (normalized, in order), shipments_a, shipments_b.

    Names are never compared all with all. Each is listed under itself and under what is left without any one of
    its characters. Names one error apart share such an entry, and where each lost its character tells the
    errors from the chance matches.
    """
    counted = shipments.where("customer IS NOT NULL").groupBy("customer").agg(F.count(F.lit(1)).alias("n"))
    names = counted.groupBy(normalize_name("customer").alias("name")).agg(F.sum("n").alias("shipments")).where("name <> ''")
    size = F.length("name")
    places = F.explode(F.sequence(F.lit(0), size)).alias("place")  # 0: nothing left out
    listed = names.select("name", "shipments", places).select(
        "name", "shipments", "place",
        F.when(F.col("place") == 0, F.col("name")).otherwise(F.concat(
            F.substring("name", F.lit(1), F.col("place") - 1), F.substring("name", F.col("place") + 1, size))).alias("entry"))
    a, b = listed.alias("a"), listed.alias("b")

    def letter(side: str, place) -> Column:
        return F.substring(f"{side}.name", place, F.lit(1))

    i, j = F.col("a.place"), F.col("b.place")
    one_longer = (i == 0) != (j == 0)
    replaced = i == j
    swapped = ((i + 1 == j) & (letter("a", i) == letter("b", j))) | ((j + 1 == i) & (letter("b", j) == letter("a", i)))
    pairs = a.join(b, (F.col("a.entry") == F.col("b.entry")) & (F.col("a.name") < F.col("b.name")) & (one_longer | replaced | (
        (i > 0) & (j > 0) & swapped)))
    return pairs.select(F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"),
                        F.col("a.shipments").alias("shipments_a"), F.col("b.shipments").alias("shipments_b")).distinct()
