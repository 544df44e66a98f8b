"""Departures to come and departures past: how soon they are reported, when trucks inside will leave, how many
will leave in the next days, and which trucks stay too long.

All but the reporting delay read the current shipment rows alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighyard.functions.days import PLANT_UTC_OFFSET, as_datetime
from weighyard.functions.stamps import parse_stamp
from weighyard.operators.quantiles import counted_quantiles
from weighyard.operators.snapshot import for_records
from weighyard.schema import STAMP_COLUMNS

DEFAULT_LIMIT = dt.timedelta(hours=4)
#: Days that a forecast looks back and ahead.
PAST_DAYS, NEXT_DAYS = 28, 7
#: Weight of a day in the forecast's average, compared with the day after it.
DAY_WEIGHT = 0.97
_STEADY = 50


def departure_reporting_delay(shipments: DataFrame, records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per plant and day of weigh-out: how long after each weigh-out the feed first reported one for the truck.

    A report is the landing of any record of the shipment with a readable weigh-out stamp. Delays are in whole
    seconds and may be negative, as stamps are typed by hand. Departures known only from fetches that the log
    lacks count in `departures` alone. Columns: plant, day, departures, p50_delay_s, p95_delay_s, max_delay_s,
    complete_at (the latest first report).
    """
    reported = records.where(parse_stamp(*STAMP_COLUMNS["weighout_ts"]).isNotNull()).select(
        F.col("tedlr_shipment_no").alias("shipment_no"), "fetch_id").join(
        for_records(fetches.select("fetch_id", "landed_at")), "fetch_id")
    first = reported.groupBy("shipment_no").agg(F.min("landed_at").alias("first_report"))
    departed = shipments.where("weighout_ts IS NOT NULL AND plant IS NOT NULL").select(
        "shipment_no", "plant", "weighout_ts").join(first, "shipment_no", "left")
    # A stamp without a zone counts seconds as if it were UTC; plant clocks are ahead of it.
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    left_at = F.timestamp_diff("SECOND", epoch, F.col("weighout_ts")) - int(PLANT_UTC_OFFSET.total_seconds())
    timed = departed.select("plant", F.to_date("weighout_ts").alias("day"), "first_report",
                            (F.floor(F.unix_micros("first_report") / 1_000_000) - left_at).cast("bigint").alias("delay_s"))
    days = timed.groupBy("plant", "day").agg(F.count(F.lit(1)).alias("departures"), F.max("delay_s").alias("max_delay_s"),
                                             F.max("first_report").alias("complete_at"))
    delays = counted_quantiles(timed, ["plant", "day"], "delay_s", {"p50_delay_s": (1, 2), "p95_delay_s": (95, 100)})
    return days.join(delays, ["plant", "day"], "left").select(
        "plant", "day", "departures", "p50_delay_s", "p95_delay_s", "max_delay_s", "complete_at")


def truck_departure_estimates(shipments: DataFrame, as_of) -> DataFrame:
    """For each truck inside at `as_of`: when it will leave, judging by finished visits for the same plant and
    material that lasted longer than it has been inside so far.

    Columns: shipment_no, plant, material, truck_number, weighin_ts, comparable_visits, expected_weighout (weigh-in
    plus the median length of those visits; NULL without any, or without a plant or material).

    No truck meets a visit row by row. Visits are counted by length; in the order of lengths, running sums give
    each truck the number of visits that were shorter, and with it the place of the median among the rest.
    """
    moment = F.lit(as_datetime(as_of)).cast("timestamp_ntz")
    inside = shipments.where((F.col("weighin_ts") <= moment) & (F.col("weighout_ts").isNull() | (F.col("weighout_ts") > moment)))
    inside = inside.select("shipment_no", "plant", "material", "truck_number", "weighin_ts",
                           F.timestamp_diff("SECOND", F.col("weighin_ts"), moment).alias("length"))
    visits = shipments.where((F.col("weighout_ts") > F.col("weighin_ts")) & (F.col("weighout_ts") <= moment)).groupBy(
        "plant", "material", F.timestamp_diff("SECOND", F.col("weighin_ts"), F.col("weighout_ts")).alias("length")).agg(
        F.count(F.lit(1)).alias("visits"))
    known = F.col("plant").isNotNull() & F.col("material").isNotNull()
    group = Window.partitionBy("plant", "material")
    both = visits.where(known).unionByName(inside.where(known), allowMissingColumns=True)
    placed = both.withColumns({"upto": F.coalesce(F.sum("visits").over(group.orderBy("length")), F.lit(0)),
                               "all": F.coalesce(F.sum("visits").over(group), F.lit(0))})
    wanted = F.when(F.col("shipment_no").isNotNull(), F.col("upto") + F.ceil((F.col("all") - F.col("upto")) / 2)).otherwise(F.col("upto"))
    # The first length from a truck's place on that enough visits reach; trucks stand before visits of their place.
    following = group.orderBy("place", F.col("shipment_no").isNull()).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    median = F.first(F.when(F.col("visits").isNotNull(), F.col("length")), ignorenulls=True).over(following)
    found = placed.withColumn("place", wanted).withColumn("median", median).where("shipment_no IS NOT NULL")
    longer = F.col("all") - F.col("upto")
    estimated = found.select("shipment_no", "plant", "material", "truck_number", "weighin_ts", longer.cast("bigint").alias("comparable_visits"),
                             F.when(longer > 0, F.timestamp_add("SECOND", F.col("median"), F.col("weighin_ts"))).alias("expected_weighout"))
    unknown = inside.where(~known).select(
        "shipment_no", "plant", "material", "truck_number", "weighin_ts", F.lit(0).cast("bigint").alias("comparable_visits"),
        F.lit(None).cast("timestamp_ntz").alias("expected_weighout"))
    return estimated.unionByName(unknown)


def dispatch_forecast(shipments: DataFrame, as_of) -> DataFrame:
    """Departures expected on each of the seven days from `as_of`'s day on, per plant and material that had any
    in the 28 days before. Columns: plant, material, day, trucks.

    The forecast is the average of those days, the later ones weighing more, times how busy the weekday usually is
    at the plant. What leaves on the day of `as_of` or later has no influence.
    """
    today = as_datetime(as_of).date()
    day = F.to_date("weighout_ts")
    past = shipments.where((day >= F.lit(today - dt.timedelta(days=PAST_DAYS))) & (day < F.lit(today))).where(
        "plant IS NOT NULL AND material IS NOT NULL")
    counted = past.groupBy("plant", "material", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    weight = F.pow(F.lit(DAY_WEIGHT), F.datediff(F.lit(today), F.col("day")) - 1)
    level = counted.groupBy("plant", "material").agg(
        (F.sum(weight * F.col("n")) / sum(DAY_WEIGHT ** i for i in range(PAST_DAYS))).alias("level"))
    # Every weekday occurs four times, so each would have a seventh of the departures. Few departures say little,
    # so both sides get some to begin with.
    on_weekday = [F.sum(F.when(F.weekday("day") == i, F.col("n")).otherwise(0)) for i in range(7)]
    busy = counted.groupBy("plant").agg(F.array(*[
        (n + _STEADY) / (F.sum("n") / 7 + _STEADY) for n in on_weekday]).alias("busy"))
    next_days = F.explode(F.sequence(F.lit(today), F.lit(today + dt.timedelta(days=NEXT_DAYS - 1)))).alias("day")
    ahead = level.join(busy, "plant").select("plant", "material", "level", "busy", next_days)
    return ahead.select("plant", "material", "day", (F.col("level") * F.get("busy", F.weekday("day"))).alias("trucks"))


def trucks_overdue_inside(shipments: DataFrame, as_of, limit: dt.timedelta = DEFAULT_LIMIT) -> DataFrame:
    """Trucks whose stay, from weigh-in to weigh-out or else to `as_of`, is longer than `limit`.

    Columns: shipment_no, plant, truck_number, weighin_ts, overdue_since (when the limit passed), weighout_ts.
    """
    since = F.timestamp_add("SECOND", F.lit(int(limit.total_seconds())), F.col("weighin_ts"))
    until = F.coalesce("weighout_ts", F.lit(as_datetime(as_of)).cast("timestamp_ntz"))
    return shipments.where(until > since).select("shipment_no", "plant", "truck_number", "weighin_ts",
                                                 since.alias("overdue_since"), "weighout_ts")
