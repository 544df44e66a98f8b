"""Report lines: section order, headings, display rules and the rendered page."""

from fixtures import AS_OF, golden_shipments

from weighyard.operators.plants import Plant
from weighyard.plans.report import report_lines, report_page

PLANTS = [Plant("2000", "West", 1), Plant("1000", "East", 2)]


def _lines(spark):
    df = report_lines(golden_shipments(spark), PLANTS, AS_OF, 8)
    return {(r.section, r.line): r.cells for r in df.collect()}


def test_sections_and_headings(spark):
    lines = _lines(spark)
    assert lines[(0, 0)] == ["Dispatch Status for 15-03-2024 at 14:30"]
    headings = [lines[(s, 0)][0] for s in range(1, 8)]
    assert headings == ["Consolidated Dispatch Status", "West Dispatch Status", "East Dispatch Status",
                        "West Customers", "East Customers", "West Packer", "East Packer"]
    assert lines[(1, 1)][0] == "Material" and lines[(4, 1)][0] == "Customer Name" and lines[(6, 1)] == [
        "Packer id", "Qty"]


def test_status_rows_blank_zeros_total_last(spark):
    lines = _lines(spark)
    section = [lines[(1, i)] for i in range(2, 8)]
    assert section[0] == ["Clinker", "", "", "1", "1"]
    assert section[1] == ["OPC Bag", "43", "3", "3", "3"]
    assert section[-1] == ["Total", "43", "4", "7", "8"]
    assert (1, 8) not in lines


def test_customer_rows_escaped_and_ordered(spark):
    lines = _lines(spark)
    east = [lines[(5, i)] for i in range(2, 4)]
    assert east == [["C&amp;D &lt;Co&gt;", "OPC Bag", "60", "", ""], ["Delta", "", "", "OPC Bulk", "44.125"]]
    west = [lines[(4, i)] for i in range(2, 6)]
    assert west[0] == ["Acme", "OPC Bag", "50", "OPC Bulk", "39.75"]
    assert [w[1] + "/" + w[3] for w in west] == ["OPC Bag/OPC Bulk", "OPC Bag/SRC Bulk", "SRC Bag/OPC Bulk",
                                                "SRC Bag/SRC Bulk"]


def test_packer_rows_keep_zero(spark):
    from pyspark.sql import functions as F

    ships = golden_shipments(spark).withColumn(
        "planned_qty", F.when(F.col("shipment_no") == "15", F.lit(0).cast("decimal(18,3)"))
        .otherwise(F.col("planned_qty")))
    df = report_lines(ships, PLANTS, AS_OF, 8)
    lines = {(r.section, r.line): r.cells for r in df.collect()}
    assert lines[(7, 2)] == ["", "0"]
    assert lines[(7, 3)] == ["P3", "75"]


def test_empty_plant_has_zero_total_and_empty_tables(spark):
    df = report_lines(golden_shipments(spark), [Plant("9999", "Nowhere", 1)], AS_OF, 8)
    lines = {(r.section, r.line): r.cells for r in df.collect()}
    assert lines[(2, 2)] == ["Total", "", "", "", ""]
    assert (3, 2) not in lines and (4, 2) not in lines


def test_page(spark):
    page = report_page(report_lines(golden_shipments(spark), PLANTS, AS_OF, 8)).collect()[0].html
    assert page.startswith("<!DOCTYPE html>")
    assert page.count("<table>") == 7 and page.count("</table>") == 7
    assert "<h1>Dispatch Status for 15-03-2024 at 14:30</h1>" in page
    assert "<td>C&amp;D &lt;Co&gt;</td>" in page
