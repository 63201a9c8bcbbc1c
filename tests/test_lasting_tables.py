"""Appends add up, late rows count, and jobs see what earlier jobs stored."""

import datetime as dt
import os
import tempfile

import pytest

from shiftmetrics.plans import ingest, reports
from shiftmetrics.plans.production import production_invalid_rows
from shiftmetrics.sinks.store import TableStore
from shiftmetrics.sources.dump import parse_inserts
from shiftmetrics.sources.tables import schema_of
from shiftmetrics.sources.weather import weather_payload_rejects
from shiftmetrics.operators.equipment import sensor_id_variants
from shiftmetrics.streaming.jobs import StreamSettings, stream_equipment_hourly


def land(spark, folder, table, rows):
    spark.createDataFrame(rows, schema_of(table)).coalesce(1).write.mode("append").parquet(os.path.join(folder, table))


def insert(number, tons, name="a.sql"):
    text = f"INSERT INTO minedb.production_logs (date, mine_id, shift, tons_extracted, quality_grade) VALUES ('2025-01-01', 1, 'Day', {tons}, 5.0);"
    return number, name, number, text


def test_streams_count_late_rows_and_resume(spark):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    settings = StreamSettings(output_dir=out + "/o", checkpoint_dir=out + "/c")
    for day in (dt.datetime(2035, 1, 1, 5), dt.datetime(2025, 6, 1, 5), dt.datetime(2025, 1, 1, 5)):
        land(spark, landing, "equipment_sensors", [(day, "HT-1", "active", 2.0, "True")])
        got = stream_equipment_hourly(spark, landing, settings)
    assert sorted(r.window_start.year for r in got.collect()) == [2025, 2025, 2035]


def test_ingest_adds_new_files_only(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    first, second = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="landing-")
    land(spark, first, "insert_dump_lines", [insert(1, 10)])
    land(spark, second, "insert_dump_lines", [insert(1, 20, "b.sql")])
    for folder in (first, second, first):
        ingest.ingest_dump_production(spark, folder, store=store)
    assert store.read("production_logs").count() == 2
    land(spark, first, "insert_dump_lines", [insert(2, 30, "c.sql")])
    added = ingest.ingest_dump_production(spark, first, store=store)
    assert [r.tons_extracted for r in added.collect()] == [30.0]
    assert sorted(r.tons_extracted for r in store.read("production_logs").collect()) == [10.0, 20.0, 30.0]


def test_ingests_quarantine_short_and_long_lines(spark):
    """Lines with too few or too many values stop no load; the good rows arrive."""
    landing = tempfile.mkdtemp(prefix="landing-")
    short = "INSERT INTO minedb.{} ({}) VALUES ({});"
    land(spark, landing, "insert_dump_lines", [
        insert(1, 10), (2, "a.sql", 2, short.format("production_logs", "date, mine_id, shift, tons_extracted, quality_grade", "'2025-01-01', 1, 'Day'")),
        (3, "a.sql", 3, short.format("mines", "mine_id, mine_code, mine_name, location, operational_status", "7, 'MINE007'")),
        (4, "a.sql", 4, short.format("mines", "mine_id, mine_name", "8, 'Pit'"))])
    land(spark, landing, "sensor_csv_lines", [(i, "a.csv", i, text) for i, text in enumerate([
        "timestamp,equipment_id,status,fuel_consumption,maintenance_alert", "2025-01-01 05:00:00,HT-1,active,2.5,True",
        "2025-01-01 05:00:00,HT-1,active", "2025-01-01 05:00:00,HT-1,active,2.5,True,more"], start=1)])
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert [r.line_id for r in ingest.ingest_dump_production(spark, landing, store=store).collect()] == [1]
    assert [r.line_id for r in ingest.ingest_dump_mines(spark, landing, store=store).collect()] == [4]
    assert [r.line_id for r in ingest.ingest_sensor_csv(spark, landing, store=store).collect()] == [2]
    assert sorted(r.line_no for r in store.read("dump_quarantine").collect()) == [2, 3]
    assert sorted((r.line_no, r.reason) for r in store.read("sensor_csv_quarantine").collect()) == [(3, "field_count"), (4, "field_count")]
    seeded = ingest.seed_if_empty(spark, landing, store=TableStore(spark, tempfile.mkdtemp(prefix="store-")))
    assert {r.table_name: r.rows_after for r in seeded.collect()} == {"mines": 1, "production_logs": 1, "equipment_sensors": 1}


def test_quarantine_keeps_findings_of_each_source(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    for tons in (-1.0, -2.0):
        folder = tempfile.mkdtemp(prefix="landing-")
        land(spark, folder, "production_logs", [(dt.date(2025, 1, 1), 1, "Day", tons, 5.0)])
        for _ in range(2):
            assert [r.tons_extracted for r in production_invalid_rows(spark, folder, store=store).collect()] == [tons]
    assert store.read("production_quarantine").count() == 2


def test_long_quoted_values_parse(spark):
    name = "it\\'s (a), " * 10_000
    line = f"INSERT INTO minedb.mines (mine_id, mine_name) VALUES (7, '{name}');"
    rows, rejects = parse_inserts(spark.createDataFrame([(1, "a", 1, line)], schema_of("insert_dump_lines")), "mines")
    assert rows.first().mine_name == name.replace("\\'", "'") and rejects.count() == 0


@pytest.mark.parametrize("rows", [[(1.0, 0.0), (2.0, 0.0)], [(5.0, 1.0), (5.0, 2.0)], [(5.0, 1.0)]])
def test_constant_series_have_no_correlation(spark, rows):
    folder = tempfile.mkdtemp(prefix="landing-")
    land(spark, folder, "daily_production_metrics", [
        (dt.date(2025, 1, i + 1), tons, 5.0, 50.0, 1.0, rain, "Clear") for i, (tons, rain) in enumerate(rows)])
    assert tuple(reports.rain_production_correlation(spark, folder).first()) == (len(rows), None)


def test_all_white_space_counts_as_such(spark):
    now = dt.datetime(2025, 1, 1)
    payloads = spark.createDataFrame([(1, now, now.date(), "\n\t ")], schema_of("weather_payloads"))
    assert weather_payload_rejects(payloads).first().reason == "empty"
    readings = spark.createDataFrame([(now, i, "active", 1.0, "True") for i in ("HT-1", "ht-1\t")], schema_of("equipment_sensors"))
    assert sensor_id_variants(readings).first().variants == 2
