"""The daily dispatch report as displayed lines, and its rendering as one web page.

The report is a table of (section, line, cells): section 0 holds the dated title, then come the
consolidated status, the status of each plant, the customers of each plant and the packers of
each plant. Line 0 of a section is its heading, line 1 the column labels, and lines 2 onward the
rows in display order. All sections come from one status aggregation, one customer pairing and
one packer aggregation; line numbers are assigned without gathering the report into one task.

Every table reads only the shipments of the lookback, so those rows (with just the columns the
tables use) are taken from the snapshot once and checkpointed to the shared folder. The three
tables then read that small table rather than each re-deriving the snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weighyard.functions.days import DEFAULT_HISTORY, as_datetime
from weighyard.functions.display import escape_markup, number_cell, text_cell
from weighyard.operators.customers import customer_dispatch
from weighyard.operators.filters import lookback
from weighyard.operators.ordering import number_rows
from weighyard.operators.packers import packer_output
from weighyard.operators.plants import Plant
from weighyard.operators.status import status_board
from weighyard.sources.storage import ensure_checkpoint_dir

# The shipment columns the status, customer and packer tables read.
REPORT_COLUMNS = ["plant", "division", "customer", "material", "packer", "planned_qty", "net_weight",
                  "planning_ts", "weighin_ts", "weighout_ts"]

STATUS_LABELS = ["Material", "Qty", "Trucks Awaiting Weigh In", "Trucks Inside", "Trucks Departed"]
CUSTOMER_LABELS = ["Customer Name", "Bagged Material Description", "Qty Bagged", "Bulk Material Description",
                   "Qty Bulk"]
PACKER_LABELS = ["Packer id", "Qty"]

LINES_SCHEMA = T.StructType([
    T.StructField("section", T.IntegerType(), False),
    T.StructField("line", T.IntegerType(), False),
    T.StructField("cells", T.ArrayType(T.StringType(), True), True),
])


def title_text(as_of) -> str:
    moment = as_datetime(as_of)
    return f"Dispatch Status for {moment.strftime('%d-%m-%Y')} at {moment.strftime('%H:%M')}"


def section_plan(plants: list[Plant]) -> list[tuple[int, str, str, str | None]]:
    """(section, kind, heading, plant code) for every section after the title."""
    plan = [(1, "status", "Consolidated Dispatch Status", None)]
    n = len(plants)
    for i, p in enumerate(plants):
        plan.append((2 + i, "status", f"{p.label} Dispatch Status", p.code))
        plan.append((2 + n + i, "customers", f"{p.label} Customers", p.code))
        plan.append((2 + 2 * n + i, "packers", f"{p.label} Packer", p.code))
    return sorted(plan)


def _fixed_lines(spark: SparkSession, as_of, plan) -> DataFrame:
    labels = {"status": STATUS_LABELS, "customers": CUSTOMER_LABELS, "packers": PACKER_LABELS}
    rows = [(0, 0, [title_text(as_of)])]
    for section, kind, heading, _ in plan:
        rows.append((section, 0, [heading]))
        rows.append((section, 1, labels[kind]))
    return spark.createDataFrame(rows, LINES_SCHEMA)


def _section_of(plan, kind: str, code_col: Column) -> Column:
    mapping = {code: section for section, k, _, code in plan if k == kind and code is not None}
    expr = None
    for code, section in mapping.items():
        cond = code_col == F.lit(code)
        expr = F.when(cond, F.lit(section)) if expr is None else expr.when(cond, F.lit(section))
    return expr if expr is not None else F.lit(None).cast("int")


def _keyed(df: DataFrame, section: Column, k0: Column, keys: list[Column], cells: list[Column]) -> DataFrame:
    padded = keys + [F.lit(None).cast("string")] * (3 - len(keys))
    return df.select(
        section.cast("int").alias("section"),
        k0.cast("int").alias("k0"),
        *[k.alias(f"k{i + 1}") for i, k in enumerate(padded)],
        F.array(*cells).alias("cells"),
    )


def report_lines(shipments: DataFrame, plants: list[Plant], as_of, history: int = DEFAULT_HISTORY) -> DataFrame:
    """Columns: section int, line int, cells array<string>."""
    spark = shipments.sparkSession
    plan = section_plan(plants)
    codes = [p.code for p in plants]
    ensure_checkpoint_dir(spark)
    shipments = lookback(shipments, as_of, history).select(*REPORT_COLUMNS).checkpoint(eager=True)

    status = status_board(shipments, as_of, history, codes, include_all=True)
    status_section = F.when(F.col("scope") == "all", F.lit(1)).otherwise(_section_of(plan, "status", F.col("scope")))
    status_rows = _keyed(
        status, status_section, F.col("is_total"), [F.col("material")],
        [text_cell("material")] + [number_cell(c) for c in ("qty", "trucks_awaiting", "trucks_inside",
                                                             "trucks_departed")],
    )
    rows = status_rows
    if codes:
        customers = customer_dispatch(shipments, as_of, codes, history)
        customer_rows = _keyed(
            customers, _section_of(plan, "customers", F.col("plant")), F.lit(0),
            [F.col("customer"), F.col("bagged_material"), F.col("bulk_material")],
            [text_cell("customer"), text_cell("bagged_material"), number_cell("qty_bagged"),
             text_cell("bulk_material"), number_cell("qty_bulk")],
        )
        packers = packer_output(shipments, as_of, codes, history)
        packer_rows = _keyed(
            packers, _section_of(plan, "packers", F.col("plant")), F.lit(0), [F.col("packer")],
            [text_cell("packer"), number_cell("qty", blank_zeros=False)],
        )
        rows = rows.unionByName(customer_rows).unionByName(packer_rows)

    order = [F.col("k0").asc(), *[F.col(f"k{i}").asc_nulls_last() for i in (1, 2, 3)]]
    numbered = number_rows(rows, order, partition_by=["section"], name="line", start=2)
    body = numbered.select("section", F.col("line").cast("int").alias("line"), "cells")
    return _fixed_lines(spark, as_of, plan).unionByName(body)


def html_lines(lines: DataFrame) -> DataFrame:
    """Each report line as a fragment of the page, cells escaped by the display rules already."""
    cells = F.col("cells")
    td = F.array_join(F.transform(cells, lambda c: F.concat(F.lit("<td>"), c, F.lit("</td>"))), "")
    th = F.array_join(F.transform(cells, lambda c: F.concat(F.lit("<th>"), escape_markup(c), F.lit("</th>"))), "")
    head = F.element_at(cells, 1)
    fragment = (
        F.when((F.col("section") == 0) & (F.col("line") == 0),
               F.concat(F.lit("<h1>"), escape_markup(head), F.lit("</h1>")))
        .when(F.col("line") == 0, F.concat(F.lit("<h2>"), escape_markup(head), F.lit("</h2>\n<table>")))
        .when(F.col("line") == 1, F.concat(F.lit("<thead><tr>"), th, F.lit("</tr></thead>")))
        .otherwise(F.concat(F.lit("<tr>"), td, F.lit("</tr>")))
    )
    closing = F.when((F.col("section") > 0) & F.col("is_last"), F.lit("\n</table>")).otherwise(F.lit(""))
    return lines.select("section", "line", F.concat(fragment, closing).alias("html"))


PAGE_HEAD = """<!DOCTYPE html>
<html lang="en">
<head>
<meta charset="UTF-8">
<meta name="viewport" content="width=device-width, initial-scale=1.0">
<style>
  body { max-width: 70rem; margin: 2rem auto; padding: 0 1rem; color: #222; font: 15px/1.5 system-ui, sans-serif; }
  h2 { margin-top: 2.5rem; font-size: 1.1rem; }
  table { border-spacing: 0; }
  thead { background: #eef2ee; }
  td, th { padding: .3rem .9rem .3rem 0; border-bottom: 1px solid #d8ddd8; text-align: left; vertical-align: top; }
  tbody tr:hover { background: #f7f9f7; }
</style>
</head>
<body>
"""
PAGE_TAIL = "\n</body>\n</html>\n"


def report_page(lines: DataFrame) -> DataFrame:
    """The whole report as one HTML document in a one-row frame (column `html`).

    The page is one string by nature; it is bounded by a single day's report, not by the
    history of shipments.
    """
    last = lines.groupBy("section").agg(F.max("line").alias("last_line"))
    marked = lines.join(F.broadcast(last), "section").withColumn("is_last", F.col("line") == F.col("last_line"))
    fragments = html_lines(marked)
    ordered = F.array_sort(F.collect_list(F.struct("section", "line", "html")))
    body = F.array_join(F.transform(ordered, lambda x: x["html"]), "\n")
    return fragments.agg(F.concat(F.lit(PAGE_HEAD), body, F.lit(PAGE_TAIL)).alias("html"))
