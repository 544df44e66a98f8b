"""End-to-end jobs over a folder of landed tables.

Each job takes the session and the folder holding the landed Parquet tables (`shipment_records`,
`feed_fetches`, `feed_pages`, `plants`) and returns a DataFrame; parameters have the daily
report's defaults. Jobs that persist a table write it under the workspace folder (by default the
session's `spark.checkpoint.dir`) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weighyard.functions.days import (
    DAY_MATCH_DATE,
    DAY_MATCH_DAY_OF_MONTH,
    DEFAULT_AS_OF,
    DEFAULT_HISTORY,
    DEFAULT_PAST_AS_OF,
    as_datetime,
    plant_time_to_utc,
    utc_instant,
)
from weighyard.operators import customers as cust
from weighyard.operators import feed_health as health
from weighyard.operators import history as hist
from weighyard.operators import activity, departures, names, planning, restatement, visits, weighbridge
from weighyard.operators import packers as pack
from weighyard.operators import status as st
from weighyard.operators.plants import plant_codes
from weighyard.operators.snapshot import snapshot_as_of
from weighyard.plans.landing import stored_snapshot
from weighyard.sources import storage as store
from weighyard.sources.feed import (
    read_feed_fetches,
    read_feed_pages,
    read_plants,
    read_shipment_corrections,
    read_shipment_records,
)


def snapshot(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """The current shipment rows, from the stored snapshot table."""
    return stored_snapshot(spark, tables_dir, workspace)


def snapshot_at(spark: SparkSession, tables_dir: str, cutoff_utc) -> DataFrame:
    """The snapshot from the records whose fetch had landed by a UTC instant."""
    return snapshot_as_of(read_shipment_records(spark, tables_dir), read_feed_fetches(spark, tables_dir),
                          utc_instant(cutoff_utc))


def _plants(spark, tables_dir, plants, reported_only=True):
    if plants is not None:
        return list(plants)
    return plant_codes(read_plants(spark, tables_dir), reported_only=reported_only)


# --- status board -------------------------------------------------------------------------------

def dispatch_status_consolidated(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                                 history: int = DEFAULT_HISTORY, day_match: str = DAY_MATCH_DATE,
                                 shipments: DataFrame | None = None) -> DataFrame:
    """Per material over all plants: waiting quantity and truck counts, plus a Total row."""
    rows = shipments if shipments is not None else snapshot(spark, tables_dir)
    return st.status_consolidated(rows, as_of, history, day_match)


def dispatch_status_day_of_month(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                                 history: int = DEFAULT_HISTORY) -> DataFrame:
    """The consolidated board where "today" matches the day number of any month."""
    return dispatch_status_consolidated(spark, tables_dir, as_of, history, DAY_MATCH_DAY_OF_MONTH)


def dispatch_status_strict(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                           history: int = DEFAULT_HISTORY) -> DataFrame:
    """The consolidated board that fails on a malformed stamp of a row inside the lookback."""
    from weighyard.operators.strict import status_consolidated_strict

    return status_consolidated_strict(read_shipment_records(spark, tables_dir), read_feed_fetches(spark, tables_dir),
                                      as_of, history)


def dispatch_status_by_plant(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                             history: int = DEFAULT_HISTORY, plants=None,
                             shipments: DataFrame | None = None) -> DataFrame:
    """The board of each reported plant (or of `plants`), each with its own Total row."""
    codes = _plants(spark, tables_dir, plants)
    rows = shipments if shipments is not None else snapshot(spark, tables_dir)
    return st.status_by_plant(rows, as_of, codes, history)


def dispatch_status_every_plant(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                                history: int = DEFAULT_HISTORY, shipments: DataFrame | None = None) -> DataFrame:
    """Scope 'all' and one scope per plant of the master, from a single aggregation."""
    codes = _plants(spark, tables_dir, None, reported_only=False)
    rows = shipments if shipments is not None else snapshot(spark, tables_dir)
    return st.status_board(rows, as_of, history, codes, include_all=True)


def dispatch_status_point_in_time(spark: SparkSession, tables_dir: str, as_of=DEFAULT_PAST_AS_OF,
                                  history: int = DEFAULT_HISTORY) -> DataFrame:
    """The every-plant board as it could be seen at a past plant-time moment."""
    rows = snapshot_at(spark, tables_dir, plant_time_to_utc(as_of))
    return dispatch_status_every_plant(spark, tables_dir, as_of, history, shipments=rows)


# --- customers and packers ----------------------------------------------------------------------

def customer_dispatch(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, history: int = DEFAULT_HISTORY,
                      plants=None, day_match: str = DAY_MATCH_DATE, strict: bool = True,
                      shipments: DataFrame | None = None) -> DataFrame:
    """Bagged and bulk quantities departed today per reported plant and customer, paired."""
    codes = _plants(spark, tables_dir, plants)
    rows = shipments if shipments is not None else snapshot(spark, tables_dir)
    return cust.customer_dispatch(rows, as_of, codes, history, day_match, strict)


def customer_dispatch_every_plant(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                                  history: int = DEFAULT_HISTORY) -> DataFrame:
    codes = _plants(spark, tables_dir, None, reported_only=False)
    return customer_dispatch(spark, tables_dir, as_of, history, plants=codes)


def customer_dispatch_day_of_month(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                                   history: int = DEFAULT_HISTORY) -> DataFrame:
    return customer_dispatch(spark, tables_dir, as_of, history, day_match=DAY_MATCH_DAY_OF_MONTH)


def customer_dispatch_lenient(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                              history: int = DEFAULT_HISTORY) -> DataFrame:
    """The customer table keeping fractional bagged sums as decimals instead of failing."""
    return customer_dispatch(spark, tables_dir, as_of, history, strict=False)


def packer_output(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, history: int = DEFAULT_HISTORY,
                  plants=None, day_match: str = DAY_MATCH_DATE, shipments: DataFrame | None = None) -> DataFrame:
    """Planned quantity departed today per reported plant and packer."""
    codes = _plants(spark, tables_dir, plants)
    rows = shipments if shipments is not None else snapshot(spark, tables_dir)
    return pack.packer_output(rows, as_of, codes, history, day_match)


def packer_output_every_plant(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                              history: int = DEFAULT_HISTORY) -> DataFrame:
    codes = _plants(spark, tables_dir, None, reported_only=False)
    return packer_output(spark, tables_dir, as_of, history, plants=codes)


def packer_output_day_of_month(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                               history: int = DEFAULT_HISTORY) -> DataFrame:
    return packer_output(spark, tables_dir, as_of, history, day_match=DAY_MATCH_DAY_OF_MONTH)


# --- report ------------------------------------------------------------------------------------

def _report(spark, tables_dir, as_of, history, plants, shipments, workspace):
    from weighyard.operators.plants import plant_list
    from weighyard.plans.report import report_lines

    master = read_plants(spark, tables_dir)
    chosen = plant_list(master, plants) if plants is not None else plant_list(master)
    rows = shipments if shipments is not None else snapshot(spark, tables_dir, workspace)
    return report_lines(rows, chosen, as_of, history)


def dispatch_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, history: int = DEFAULT_HISTORY,
                    plants=None, workspace: str | None = None, shipments: DataFrame | None = None) -> DataFrame:
    """The daily report as displayed lines, written in place of the previous report and read back."""
    lines = _report(spark, tables_dir, as_of, history, plants, shipments, workspace)
    root = store.job_root(spark, "dispatch_report", tables_dir, workspace, layout=2)
    return spark.read.parquet(store.publish_file(lines, root))


def dispatch_report_point_in_time(spark: SparkSession, tables_dir: str, as_of=DEFAULT_PAST_AS_OF,
                                  history: int = DEFAULT_HISTORY, plants=None,
                                  workspace: str | None = None) -> DataFrame:
    """A past daily report rebuilt from the records landed by its moment, filed under its as_of."""
    rows = snapshot_at(spark, tables_dir, plant_time_to_utc(as_of))
    lines = _report(spark, tables_dir, as_of, history, plants, rows, workspace)
    stamp = as_datetime(as_of).strftime("%Y%m%dT%H%M%S")
    root = f"{store.job_root(spark, 'dispatch_report_at', tables_dir, workspace, layout=2)}/as_of={stamp}"
    return spark.read.parquet(store.publish_file(lines, root))


def dispatch_report_html(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, history: int = DEFAULT_HISTORY,
                         plants=None, workspace: str | None = None) -> DataFrame:
    """The report as one styled web page, written in place of the previous page and returned as one row."""
    from weighyard.plans.report import report_page

    page = report_page(_report(spark, tables_dir, as_of, history, plants, None, workspace))
    root = store.job_root(spark, "dispatch_report_html", tables_dir, workspace, layout=2)
    path = store.publish_file(page, root, fmt="text")
    return spark.read.text(path, wholetext=True).withColumnRenamed("value", "html")


# --- listings ----------------------------------------------------------------------------------

def planning_order_listing(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                           history: int = DEFAULT_HISTORY) -> DataFrame:
    """Lookback shipments numbered in order of planned arrival."""
    from weighyard.operators.listing import planning_order_listing as listing

    return listing(snapshot(spark, tables_dir), as_of, history)


def truck_status_detail(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        history: int = DEFAULT_HISTORY) -> DataFrame:
    """The shipments behind the board, with their three status flags."""
    from weighyard.operators.listing import truck_status_detail as detail

    return detail(snapshot(spark, tables_dir), as_of, history)


# --- history over the whole snapshot ------------------------------------------------------------

def waiting_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.waiting_backlog(snapshot(spark, tables_dir))


def daily_dispatch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.daily_dispatch_history(snapshot(spark, tables_dir))


def customer_dispatch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.customer_dispatch_history(snapshot(spark, tables_dir))


def packer_daily_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.packer_daily_output(snapshot(spark, tables_dir))


# --- trucks inside the plant ---------------------------------------------------------------------

def truck_turnaround_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant, material and weigh-out day: trucks that left and their minutes at the plant."""
    from weighyard.operators.yard import truck_turnaround_by_day as turnaround

    return turnaround(snapshot(spark, tables_dir))


def weighbridge_mismatch(spark: SparkSession, tables_dir: str, tolerance=None) -> DataFrame:
    """Shipments whose recorded net weight disagrees with their two weighings."""
    from weighyard.operators.yard import DEFAULT_TOLERANCE
    from weighyard.operators.yard import weighbridge_mismatch as mismatch

    return mismatch(snapshot(spark, tables_dir), DEFAULT_TOLERANCE if tolerance is None else tolerance)


def turnaround_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished visits whose length is unusual for their plant and material."""
    from weighyard.operators.yard import turnaround_outliers as outliers

    return outliers(snapshot(spark, tables_dir))


def truck_queue_by_hour(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        history: int = DEFAULT_HISTORY) -> DataFrame:
    """Per plant and full hour, the trucks planned by then but not yet weighed in."""
    from weighyard.operators.queue import truck_queue_by_hour as queue

    return queue(snapshot(spark, tables_dir), as_of, history)


def truck_visit_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits that overlap another visit of the same truck."""
    return visits.truck_visit_conflicts(snapshot(spark, tables_dir))


def plan_fulfilment_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant, material and planned day, when the planned trucks left."""
    return planning.plan_fulfilment_by_day(snapshot(spark, tables_dir))


def packer_fill_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, plant, packer and material, the average weight of a bag."""
    return planning.packer_fill_weight(snapshot(spark, tables_dir))


def departure_reporting_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and day, how long after each weigh-out the feed first reported it."""
    return departures.departure_reporting_delay(snapshot(spark, tables_dir), read_shipment_records(spark, tables_dir),
                                                read_feed_fetches(spark, tables_dir))


def truck_departure_estimates(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """When each truck now inside will leave, judging by finished visits."""
    return departures.truck_departure_estimates(snapshot(spark, tables_dir), as_of)


def dispatch_forecast(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Departures expected in the next seven days per plant and material."""
    return departures.dispatch_forecast(snapshot(spark, tables_dir), as_of)


def active_customers_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and day, the customers served in the last 7 and 28 days, and those won and lost."""
    return activity.active_customers_rolling(snapshot(spark, tables_dir))


def weighbridge_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and day, how far empty trucks weigh off their usual weight."""
    return weighbridge.weighbridge_drift(snapshot(spark, tables_dir))


def dispatch_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, plant and material, the departures known when the day closed and those known now."""
    landed = read_shipment_records(spark, tables_dir).unionByName(read_shipment_corrections(spark, tables_dir))
    return restatement.dispatch_restatement(landed, read_feed_fetches(spark, tables_dir))


# --- feed health -------------------------------------------------------------------------------

def feed_quality_by_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.feed_quality_by_fetch(read_shipment_records(spark, tables_dir), read_feed_fetches(spark, tables_dir))


def duplicate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.duplicate_rows(read_shipment_records(spark, tables_dir))


def late_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.late_rows(read_shipment_records(spark, tables_dir), read_feed_fetches(spark, tables_dir))


def feed_coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.feed_coverage_by_day(read_feed_fetches(spark, tables_dir), read_shipment_records(spark, tables_dir),
                                       read_feed_pages(spark, tables_dir))


def material_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.material_name_variants(read_shipment_records(spark, tables_dir))


def customer_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.customer_name_collisions(read_shipment_records(spark, tables_dir))


def customer_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names one typing error apart."""
    return names.customer_name_matches(snapshot(spark, tables_dir))


def fetch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch with the rows that landed under it, and where the log disagrees."""
    return health.fetch_reconciliation(
        read_feed_fetches(spark, tables_dir), read_shipment_records(spark, tables_dir),
        read_shipment_corrections(spark, tables_dir), read_feed_pages(spark, tables_dir))


def shipment_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed fields that changed from one version of a shipment to the next, corrections included."""
    from weighyard.operators.changes import shipment_version_changes as changes

    landed = read_shipment_records(spark, tables_dir).unionByName(read_shipment_corrections(spark, tables_dir))
    return changes(landed, read_feed_fetches(spark, tables_dir))
