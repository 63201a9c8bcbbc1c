"""Tasks that compare or order readings hold a bounded number of them."""

import datetime as dt

import pytest

from shiftmetrics.functions import parts
from shiftmetrics.operators.equipment import duplicate_sensor_readings
from shiftmetrics.operators.mines import machine_day_litres
from shiftmetrics.sources.tables import schema_of


@pytest.mark.parametrize("operator", [duplicate_sensor_readings, machine_day_litres])
def test_parts_grow_in_number_and_not_in_size(spark, monkeypatch, operator):
    monkeypatch.setattr(parts, "ROWS_PER_PART", 10)
    start = dt.datetime(2025, 3, 1)
    rows = [(start + dt.timedelta(hours=i), f"HT-{i % 7}", "active", 1.0, "False") for i in range(450)]
    plan = operator(spark.createDataFrame(rows, schema_of("equipment_sensors")))._jdf.queryExecution().toString()
    assert ", 45), REPARTITION_BY_NUM" in plan
