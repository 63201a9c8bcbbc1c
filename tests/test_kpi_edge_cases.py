"""Hand-built edge cases of the two KPI definitions, weather labels and validation rules."""

import datetime as dt

import pytest

from shiftmetrics.functions.columns import (
    RANGE_RAIN_LABELS,
    REBUILD_RAIN_LABELS,
    rain_label,
    round1,
    strict_bool,
)
from shiftmetrics.operators import kpi, quality
from shiftmetrics.operators.weather import calendar_spine, resolve_dates
from shiftmetrics.sources.tables import schema_of

D1 = dt.date(2025, 6, 1)
D2 = dt.date(2025, 6, 2)
AS_OF = "2025-06-30"


def logs(spark, rows):
    return spark.createDataFrame(rows, schema_of("production_logs"))


def readings(spark, rows):
    return spark.createDataFrame(rows, schema_of("equipment_sensors"))


def no_weather(spark):
    return spark.createDataFrame([], "date date, temperature_mean double, "
                                     "precipitation_sum double, weather_impact string, "
                                     "payload_id bigint")


def ts(d, h=12, m=0, s=0):
    return dt.datetime(d.year, d.month, d.day, h, m, s)


def by_date(df):
    return {r["date"]: r for r in df.collect()}


def test_negative_shift_differs_between_definitions(spark):
    lg = logs(spark, [(D1, 1, "Day", 100.0, 4.0), (D1, 1, "Night", -50.0, 6.0)])
    empty = readings(spark, [])
    rebuild = by_date(kpi.daily_metrics_rebuild(lg, empty, no_weather(spark), AS_OF))[D1]
    rng = by_date(kpi.daily_metrics_range(lg, empty, no_weather(spark), D1, D1, AS_OF))[D1]
    assert rebuild["total_production_daily"] == 100 and rng["total_production_daily"] == 100
    assert rebuild["average_quality_grade"] == 4 and rng["average_quality_grade"] == 5


def test_all_bad_day(spark):
    lg = logs(spark, [(D1, 1, "Day", -50.0, 4.0)])
    empty = readings(spark, [])
    assert kpi.daily_metrics_rebuild(lg, empty, no_weather(spark), AS_OF).count() == 0
    row = by_date(kpi.daily_metrics_range(lg, empty, no_weather(spark), D1, D1, AS_OF))[D1]
    assert row["total_production_daily"] == 0 and row["fuel_efficiency"] == 0


def test_uneven_sampling_pooled_against_per_machine(spark):
    lg = logs(spark, [(D1, 1, "Day", 1000.0, 4.0)])
    rd = readings(spark, [(ts(D1, 1), "A", "active", 10.0, "False"),
                          (ts(D1, 2), "A", "active", 10.0, "False"),
                          (ts(D1, 3), "A", "active", 10.0, "False"),
                          (ts(D1, 4), "B", "idle", 30.0, "False")])
    rebuild = by_date(kpi.daily_metrics_rebuild(lg, rd, no_weather(spark), AS_OF))[D1]
    rng = by_date(kpi.daily_metrics_range(lg, rd, no_weather(spark), D1, D1, AS_OF))[D1]
    assert rebuild["equipment_utilization"] == pytest.approx(75.0)
    assert rebuild["fuel_efficiency"] == pytest.approx(15.0 / 1000 * 1000)
    assert rng["equipment_utilization"] == pytest.approx(50.0)
    assert rng["fuel_efficiency"] == pytest.approx(20.0 / 1000)


def test_day_without_sensors(spark):
    lg = logs(spark, [(D1, 1, "Day", 1000.0, 4.0)])
    empty = readings(spark, [])
    rebuild = by_date(kpi.daily_metrics_rebuild(lg, empty, no_weather(spark), AS_OF))[D1]
    rng = by_date(kpi.daily_metrics_range(lg, empty, no_weather(spark), D1, D1, AS_OF))[D1]
    assert rebuild["equipment_utilization"] == 85.0
    assert rebuild["fuel_efficiency"] == pytest.approx(20.0 / 1000 * 1000)
    assert rng["equipment_utilization"] is None and rng["fuel_efficiency"] is None


def test_zero_or_null_fuel_gives_fallback_efficiency(spark):
    lg = logs(spark, [(D1, 1, "Day", 1000.0, 4.0), (D2, 1, "Day", 1000.0, 4.0)])
    rd = readings(spark, [(ts(D1), "A", "active", 0.0, "False"),
                          (ts(D2), "A", "active", None, "False"),
                          (ts(D2, 13), "A", "active", float("nan"), "False")])
    rebuild = by_date(kpi.daily_metrics_rebuild(lg, rd, no_weather(spark), AS_OF))
    assert rebuild[D1]["fuel_efficiency"] == 2.5 and rebuild[D2]["fuel_efficiency"] == 2.5


def test_status_case_and_null_are_inactive(spark):
    lg = logs(spark, [(D1, 1, "Day", 1000.0, 4.0)])
    rd = readings(spark, [(ts(D1, 1), "A", "Active", 1.0, "True"),
                          (ts(D1, 2), "A", None, 1.0, "True"),
                          (ts(D1, 3), "A", " active", 1.0, "True"),
                          (ts(D1, 4), "A", "active", 1.0, "True")])
    rebuild = by_date(kpi.daily_metrics_rebuild(lg, rd, no_weather(spark), AS_OF))[D1]
    assert rebuild["equipment_utilization"] == pytest.approx(25.0)


def test_end_of_range_reading_counts(spark):
    rd = readings(spark, [(dt.datetime(2025, 6, 2, 23, 59, 59, 999000), "A", "active", 1.0, "x"),
                          (dt.datetime(2025, 6, 3, 0, 0, 0), "A", "active", 1.0, "x")])
    assert kpi.readings_in_range(rd, D1, D2).count() == 1


def test_alert_text_mapping(spark):
    df = spark.createDataFrame([("True",), ("False",), ("yes",), ("TRUE",), ("",), (None,)],
                               "a string")
    assert [r[0] for r in df.select(strict_bool("a")).collect()] == [
        True, False, None, None, None, None]


def test_rain_labels_and_rounding(spark):
    df = spark.createDataFrame([(0.0,), (0.04,), (10.0,), (10.04,), (0.15,)], "mm double")
    rows = df.select(rain_label("mm", REBUILD_RAIN_LABELS).alias("a"),
                     rain_label(round1("mm"), RANGE_RAIN_LABELS).alias("b"),
                     round1("mm").alias("r")).collect()
    assert [r.a for r in rows] == ["Clear", "Light Rain", "Light Rain", "Heavy Rain",
                                   "Light Rain"]
    assert [r.b for r in rows] == ["No Rain", "No Rain", "Low Rain", "Low Rain", "Low Rain"]
    assert [r.r for r in rows] == [0.0, 0.0, 10.0, 10.0, 0.2]


def test_weather_age_window(spark):
    as_of = dt.date(2025, 6, 30)
    ages = [-1, 0, 92, 93]
    dates = [as_of - dt.timedelta(days=a) for a in ages]
    obs = spark.createDataFrame([(d, 20.0, 1.0, "Light Rain", 1) for d in dates],
                                "date date, temperature_mean double, precipitation_sum double, "
                                "weather_impact string, payload_id bigint")
    spine = spark.createDataFrame([(d,) for d in dates], "date date")
    got = {r.date: r.weather_source for r in resolve_dates(spine, obs, as_of).collect()}
    assert [got[d] for d in dates] == ["imputed", "observed", "observed", "imputed"]


def test_seasonal_stand_in_is_repeatable_and_in_range(spark):
    spine = calendar_spine(spark, "2024-01-01", "2024-12-31")
    empty_obs = no_weather(spark)
    a = resolve_dates(spine, empty_obs, "2025-06-30").orderBy("date").collect()
    b = resolve_dates(spine, empty_obs, "2025-06-30").orderBy("date").collect()
    assert a == b and len(a) == 366
    for r in a:
        assert 23.9 <= r.temperature_mean <= 30.1
        assert 0.0 <= r.precipitation_sum <= 25.0
        assert r.weather_source == "imputed"


def test_reversed_range_gives_no_dates(spark):
    assert calendar_spine(spark, "2025-02-01", "2025-01-01").count() == 0


def kpi_rows(spark, rows):
    return spark.createDataFrame(rows, schema_of("daily_production_metrics"))


def test_validation_bounds_pass(spark):
    k = kpi_rows(spark, [(D1, 10.0, 0.0, 0.0, 1.0, 0.0, "Clear"),
                         (D2, 10.0, 10.0, 100.0, 1.0, 0.0, "Clear"),
                         (dt.date(2025, 6, 3), 10.0, 5.0, None, 1.0, 0.0, "Clear"),
                         (dt.date(2025, 6, 4), float("nan"), 5.0, float("nan"), 1.0, 0.0, "x")])
    assert quality.validation_report(k).count() == 0


def test_each_rule_fires_and_messages_join_in_order(spark):
    k = kpi_rows(spark, [(D1, -1.0, 5.0, 50.0, 1.0, 1.0, "x"),
                         (D2, 10.0, 5.0, 120.0, 1.0, None, "x"),
                         (dt.date(2025, 6, 3), 10.0, 11.0, 50.0, 1.0, float("nan"), "x")])
    report = quality.validation_report(k).orderBy("rule").collect()
    assert [(r.rule, r.violations) for r in report] == [(1, 1), (2, 1), (3, 2), (4, 1)]
    assert report[2].message == "Found 2 days with missing weather data"
    entry = quality.validation_log_entry(quality.validation_report(k)).collect()
    assert entry[0].rules_failed == 4
    assert entry[0].message == "; ".join(r.message for r in report)


def test_replace_batch_dates(spark):
    stored = kpi_rows(spark, [(dt.date(2025, 6, d), float(d), 5.0, 50.0, 1.0, 1.0, "old")
                              for d in (1, 2, 2, 3)])
    batch = kpi_rows(spark, [(dt.date(2025, 6, d), 100.0 + d, 5.0, 50.0, 1.0, 1.0, "new")
                             for d in (2, 4)])
    out = sorted((r.date.day, r.weather_impact) for r in
                 kpi.replace_batch_dates(stored, batch).collect())
    assert out == [(1, "old"), (2, "new"), (3, "old"), (4, "new")]
    again = kpi.replace_batch_dates(kpi.replace_batch_dates(stored, batch), batch)
    assert sorted(r.date.day for r in again.collect()) == [1, 2, 3, 4]


def test_results_do_not_depend_on_partitioning(spark):
    lg = logs(spark, [(dt.date(2025, 6, 1 + i % 5), i % 3, "Day", float(i), 4.0)
                      for i in range(1, 200)])
    a = sorted(tuple(r) for r in kpi.daily_metrics_rebuild(
        lg, readings(spark, []), no_weather(spark), AS_OF).collect())
    b = sorted(tuple(r) for r in kpi.daily_metrics_rebuild(
        lg.repartition(7), readings(spark, []), no_weather(spark), AS_OF).collect())
    assert a == b
