"""The plant master: which plants a report covers, in which order, under which label."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Plant:
    code: str
    label: str
    order: int


def plant_list(plants: DataFrame, codes=None, reported_only: bool = True) -> list[Plant]:
    """Plants of the master in report order.

    With `codes`, those plants in the given order (a code missing from the master is labelled by
    its code); otherwise the reported plants, or every plant when `reported_only` is False.
    """
    rows = plants.select("plant", "label", "report_order", "reported").collect()  # one row a plant
    by_code = {r["plant"]: r for r in rows}
    if codes is not None:
        out = []
        for i, code in enumerate(codes):
            r = by_code.get(code)
            out.append(Plant(code, r["label"] if r else code, i))
        return out
    chosen = [r for r in rows if r["plant"] is not None and (r["reported"] or not reported_only)]
    chosen.sort(key=lambda r: (r["report_order"] is None, r["report_order"], r["plant"]))
    return [Plant(r["plant"], r["label"], r["report_order"]) for r in chosen]


def plant_codes(plants: DataFrame, codes=None, reported_only: bool = True) -> list[str]:
    return [p.code for p in plant_list(plants, codes, reported_only)]
