"""Forecast, estimates, quantiles and misspelt names against brute force on made-up rows and the landed tables."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from weighyard.operators.departures import dispatch_forecast, truck_departure_estimates
from weighyard.operators.names import customer_name_matches
from weighyard.operators.quantiles import counted_quantiles
from weighyard.plans import jobs

AS_OF = dt.datetime(2024, 3, 8, 14, 30)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_is_about_as_good_as_the_mean_of_past_days(spark, data_dir, folder):
    shipments = jobs.snapshot(spark, f"{data_dir}/{folder}").select("plant", "material", "weighout_ts").cache()
    left = Counter((r.plant, r.material, r.day) for r in shipments.where("weighout_ts IS NOT NULL").selectExpr(
        "plant", "material", "to_date(weighout_ts) AS day").collect())
    forecast = {(r.plant, r.material, r.day): r.trucks for r in dispatch_forecast(shipments, AS_OF).collect()}
    today = AS_OF.date()
    mean = defaultdict(float)
    for (plant, material, day), n in left.items():
        if plant is not None and material is not None and today - dt.timedelta(days=28) <= day < today:
            mean[plant, material] += n / 28
    assert set(forecast) == {(*k, today + dt.timedelta(days=i)) for k in mean for i in range(7)}
    error = sum(abs(v - left[k]) for k, v in forecast.items())
    error_of_mean = sum(abs(mean[k[:2]] - left[k]) for k in forecast)
    assert error <= 1.05 * error_of_mean and min(forecast.values()) >= 0
    known = dispatch_forecast(shipments.where("weighout_ts < '2024-03-08'"), AS_OF).collect()
    assert {(r.plant, r.material, r.day): r.trucks for r in known} == forecast


def test_estimates_match_brute_force(spark):
    rnd, now = random.Random(3), dt.datetime(2024, 3, 15, 14, 30)
    rows = []
    for i in range(600):
        entered = now - dt.timedelta(minutes=rnd.randint(-30, 600))
        left = None if rnd.random() < 0.2 else entered + dt.timedelta(minutes=rnd.randint(-5, 300))
        rows.append((f"S{i}", rnd.choice(["1000", "2000", None]), rnd.choice(["Bag", "Bulk", None]), f"T{i}", entered, left))
    lengths = defaultdict(list)
    for _, plant, material, _, a, b in rows:
        if b and a < b <= now:
            lengths[plant, material].append(b - a)
    expected = {}
    for no, plant, material, _, a, b in rows:
        if a <= now and (b is None or b > now):
            longer = sorted(x for x in lengths[plant, material] if x > now - a) if plant and material else []
            expected[no] = (len(longer), a + longer[(len(longer) + 1) // 2 - 1] if longer else None)
    frame = spark.createDataFrame(rows, "shipment_no string, plant string, material string, truck_number string, "
                                        "weighin_ts timestamp_ntz, weighout_ts timestamp_ntz")
    got = {r.shipment_no: (r.comparable_visits, r.expected_weighout) for r in truck_departure_estimates(frame, now).collect()}
    assert got == expected


def test_quantiles_match_brute_force(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([None, *range(12)])) for _ in range(300)] + [("c", None), ("d", 5)]
    expected = {}
    for key in ("a", "b", None, "d"):
        values = sorted(v for k, v in rows if k == key and v is not None)
        expected[key] = (len(values), values[(len(values) + 1) // 2 - 1], values[-(-95 * len(values) // 100) - 1])
    got = counted_quantiles(spark.createDataFrame(rows, "k string, v int"), ["k"], "v", {"p50": (1, 2), "p95": (95, 100)})
    assert {r.k: (r.n, r.p50, r.p95) for r in got.collect()} == expected


def _one_error_apart(a, b):
    if abs(len(a) - len(b)) == 1:
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))
    differ = [i for i, (x, y) in enumerate(zip(a, b)) if x != y] if len(a) == len(b) else []
    return len(differ) == 1 or len(differ) == 2 and differ[1] == differ[0] + 1 and (
        a[differ[0]], a[differ[1]]) == (b[differ[1]], b[differ[0]])


def test_name_matches_match_brute_force(spark):
    rnd = random.Random(5)
    names = ["".join(rnd.choice("abé ") for _ in range(rnd.randint(0, 6))) for _ in range(150)] + [
        " Acme  Ltd", "ACME LTD", "Acme Lt", "Amce Ltd", "Straße", "STRASSE", "strase", "𝒳y", "y", None, " "]
    counts = Counter(" ".join(n.casefold().split()) for n in names if n is not None)
    counts.pop("", None)
    expected = {(a, b, counts[a], counts[b]) for a in counts for b in counts if a < b and _one_error_apart(a, b)}
    rows = customer_name_matches(spark.createDataFrame([(n,) for n in names], "customer string")).collect()
    assert len(rows) == len(expected) > 20 and {tuple(r) for r in rows} == expected
