"""Approximate aggregates against brute force, and laws of the forecast jobs."""

import math

from shiftmetrics.operators.equipment import (
    approx_distinct_equipment_daily,
    approx_fuel_quantiles_daily,
)
from shiftmetrics.operators.production import approx_mine_tonnage_median, positive_logs
from shiftmetrics.sources.tables import read_table


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= max(1, 0.01 * n) for r in ranks)


def test_fuel_quantiles_within_rank_tolerance(spark, odd):
    readings = read_table(spark, odd, "equipment_sensors")
    got = {r.date: r for r in approx_fuel_quantiles_daily(readings).collect()}
    pdf = readings.toPandas()
    pdf = pdf[pdf.fuel_consumption.notna()]
    pdf["date"] = pdf["timestamp"].dt.date
    for d, g in pdf.groupby("date"):
        vals = g.fuel_consumption.tolist()
        r = got[d]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (d, q)


def test_distinct_machines_within_five_percent(spark, odd):
    readings = read_table(spark, odd, "equipment_sensors")
    got = {r.date: r for r in approx_distinct_equipment_daily(readings).collect()}
    pdf = readings.toPandas()
    pdf["date"] = pdf["timestamp"].dt.date
    for d, g in pdf.groupby("date"):
        exact = g.equipment_id.dropna().nunique()
        assert got[d].readings == len(g)
        assert abs(got[d].machines - exact) <= 0.05 * exact


def test_mine_median_within_rank_tolerance(spark, odd):
    logs = read_table(spark, odd, "production_logs")
    got = {r.mine_id: r for r in approx_mine_tonnage_median(logs).collect()}
    pdf = positive_logs(logs).toPandas()
    for m, g in pdf.groupby("mine_id"):
        assert got[m].n == len(g)
        assert _rank_ok(g.tons_extracted.tolist(), got[m].median_tons, 0.5)
