"""How many customers a plant serves, and which it wins and loses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days that a customer counts as active after a departure, for the short and the long count.
SHORT, LONG = 7, 28


def active_customers_rolling(shipments: DataFrame) -> DataFrame:
    """Per plant and day, from its first departure to its last: the customers served in the last 7 and 28 days.

    Columns: plant, day, active_7, active_28, won (customers served that day for the first time in more than 28
    days, or ever), lost (those last served 28 days ago). So active_28 is that of the day before plus won less lost.
    Departures without a plant or customer number don't count.

    No day meets the days before it. Each day on which a customer is served begins a stretch that ends after so many
    days, or at the customer's next such day; sums of the beginnings less the ends are the exact counts.
    """
    served = shipments.where("weighout_ts IS NOT NULL AND plant IS NOT NULL AND customer_no <> ''").select(
        "plant", "customer_no", F.to_date("weighout_ts").alias("day")).distinct()
    in_time = Window.partitionBy("plant", "customer_no").orderBy("day")
    visits = served.withColumns({"before": F.lag("day").over(in_time), "next": F.lead("day").over(in_time)})

    def change(at, short=0, long=0, won=0, lost=0):
        return F.struct(at.alias("day"), *[F.lit(v).cast("bigint").alias(name) for name, v in (
            ("short", short), ("long", long), ("won", won), ("lost", lost))])

    gap = F.datediff("next", "day")
    changes = visits.select("plant", F.explode(F.array(
        change(F.col("day"), 1, 1, won=F.col("before").isNull() | (F.datediff("day", "before") > LONG)),
        change(F.least(F.date_add("day", SHORT), "next"), short=-1),  # least skips a NULL
        change(F.least(F.date_add("day", LONG), "next"), long=-1, lost=gap.isNull() | (gap > LONG)))).alias("c")).select("plant", "c.*")
    span = served.groupBy("plant").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    every_day = span.select("plant", F.explode(F.sequence("first", "last")).alias("day"), F.lit(True).alias("shown"))
    by_day = changes.unionByName(every_day, allowMissingColumns=True).groupBy("plant", "day").agg(
        F.max("shown").alias("shown"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("short", "long", "won", "lost")])
    upto = Window.partitionBy("plant").orderBy("day")
    return by_day.select("plant", "day", F.sum("short").over(upto).alias("active_7"), F.sum("long").over(upto).alias("active_28"),
                         "won", "lost", "shown").where("shown").drop("shown")
