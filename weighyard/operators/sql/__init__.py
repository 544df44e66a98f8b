"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file is one query over views named like the landed tables (`shipment_records`,
`feed_fetches`, `feed_pages`, `plants`), with the jobs' default parameters written in.
`reference_sql(name)` prefixes the shared typing and snapshot steps the query builds on.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = ["typed_records", "ranked_records", "shipment_snapshot"]  # each builds on those before it


def sql_text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _body(name: str) -> str:
    lines = [ln for ln in sql_text(name).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


_REPORT_DAY = "DATE '2024-03-15'"
_RECORDS_SOURCE = "FROM shipment_records"


def reference_sql(name: str, landed_by: str | None = None, report_day: str | None = None,
                  corrections: bool = False) -> str:
    """The full query `name`, with the typing and snapshot steps it needs as common table expressions.

    `landed_by` (a UTC time, 'yyyy-MM-dd HH:mm:ss') keeps only the records whose fetch had landed
    by then; `report_day` ('yyyy-MM-dd') replaces the default report day of the board queries;
    `corrections` adds the rows of shipment_corrections to the records.
    """
    if name == "typed_records":
        return _body(name)
    shared = _SHARED[:_SHARED.index(name)] if name in _SHARED else _SHARED
    bodies = {s: _body(s) for s in shared + [name]}
    if landed_by is not None:
        landed = (f"FROM (SELECT * FROM shipment_records WHERE fetch_id IN (SELECT fetch_id FROM feed_fetches "
                  f"WHERE landed_at <= TIMESTAMPTZ '{landed_by}+00')) AS shipment_records")
        bodies["typed_records"] = bodies["typed_records"].replace(_RECORDS_SOURCE, landed)
    if corrections:
        both = ("FROM (SELECT * FROM shipment_records UNION ALL BY NAME SELECT * FROM shipment_corrections) "
                "AS shipment_records")
        bodies["typed_records"] = bodies["typed_records"].replace(_RECORDS_SOURCE, both)
    if report_day is not None:
        bodies[name] = bodies[name].replace(_REPORT_DAY, f"DATE '{report_day}'")
    ctes = ",\n".join(f"{s} AS (\n{bodies[s]}\n)" for s in shared)
    return f"WITH {ctes}\nSELECT * FROM (\n{bodies[name]}\n) AS q"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
