"""Replayed loads, tonnage outliers, answered alerts, machine states and the tables that streams keep, on made-up rows."""

import datetime as dt
import os
import random
import tempfile

from shiftmetrics.operators.equipment import latest_runs, machine_states, maintenance_response_times, status_readings
from shiftmetrics.operators.production import tonnage_outliers, usual_tonnage
from shiftmetrics.plans import kpi, reports, runs
from shiftmetrics.session import STORE_DIR_CONF
from shiftmetrics.sinks.store import TableStore
from shiftmetrics.sources.tables import schema_of
from shiftmetrics.streaming.jobs import StreamSettings, stream_equipment_hourly, stream_machine_state

DAY = dt.date(2025, 3, 1)
NAN = float("nan")


def table(spark, name, rows):
    return spark.createDataFrame(rows, schema_of(name))


def land(spark, folder, name, rows):
    table(spark, name, rows).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def at(day, hour=0, minute=0):
    return dt.datetime(2025, 3, day, hour, minute)


def test_usual_tonnage_is_the_exact_lower_median(spark):
    draw = random.Random(3)
    tons = {mine: [round(draw.choice((draw.uniform(0, 3), draw.uniform(0, 900), 2.5)), 2) for _ in range(n)] for mine, n in ((1, 1), (2, 2), (3, 40), (4, 41))}
    logs = table(spark, "production_logs", [(DAY, m, "Day", t, 5.0) for m, rows in tons.items() for t in (*rows, None, NAN, -5.0, 0.0)])
    expected = {}
    for mine, rows in tons.items():
        counted = sorted(t for t in rows if t > 0)
        expected[mine] = counted[(len(counted) + 1) // 2 - 1]
    assert {r.mine_id: r.usual_tons for r in usual_tonnage(logs).collect()} == expected


def test_outliers_keep_their_repeats_and_share_the_day(spark):
    logs = table(spark, "production_logs", [(DAY, 1, "Day", 10.0, 5.0)] * 5 + [(DAY, 1, "Night", 150.0, NAN)] * 2 + [
        (DAY, 1, "Night", 100.0, 5.0), (DAY, 2, "Day", 50.0, 5.0), (DAY, 2, None, NAN, 5.0), (DAY, 3, "Day", None, 5.0)])
    assert [tuple(r) for r in tonnage_outliers(logs).collect()] == [(DAY, 1, "Night", 150.0, 10.0, 0.3)] * 2
    assert tonnage_outliers(logs.limit(0)).count() == 0


def test_alerts_wait_for_the_next_maintenance_of_their_machine(spark):
    reading = lambda when, status, alert="True", machine="HT-1": (when, machine, status, 1.0, alert)
    rows = [
        reading(at(1, 8), "active"), reading(at(1, 9), None, machine=" ht-1"), reading(at(1, 9), "idle"),  # one time, sent twice
        reading(at(1, 10), "active", "true"), reading(at(1, 10, 30), " Maintenance "),  # answers 8 and 9 o'clock
        reading(at(1, 11), "maintenance"),  # answers nothing
        reading(at(1, 23), "active"), reading(at(2, 5), "active"), reading(at(4, 1), "MAINTENANCE", "False"),  # days later
        reading(at(5, 7), "active"), reading(at(5, 7), "maintenance"),  # at the same moment
        reading(at(6, 1), "active"), reading(at(7, 1), "active"),  # still open
        reading(at(1, 1), "maintenance", machine="HT-2"), reading(at(1, 2), "active", machine=None)]
    got = sorted(map(tuple, maintenance_response_times(table(spark, "equipment_sensors", rows * 2)).collect()), key=lambda r: r[2])
    assert got == [("HT-1", at(1, 10, 30), at(1, 8), 2, 2.5), ("HT-1", at(4, 1), at(1, 23), 2, 50.0),
                   ("HT-1", at(5, 7), at(5, 7), 1, 0.0), ("HT-1", None, at(6, 1), 2, None)]


def test_repair_removes_repeats_once_and_files_stay_loaded(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    log, reading = (DAY, 1, "Day", 100.0, NAN), (at(2, 5), "HT-1", "active", None, "True")
    land(spark, folder, "mines", [(1, "M1", "Pit", None, "Active")] * 2)
    land(spark, folder, "production_logs", [log, log, (DAY, 1, "Day", 90.0, NAN), (dt.date(2025, 3, 2), 1, "Day", 5.0, 5.0)])
    land(spark, folder, "equipment_sensors", [reading] * 3 + [(at(2, 6), "HT-1", "idle", 1.0, "True"), (at(3), "HT-1", "idle", 1.0, "x")])
    land(spark, folder, "weather_payloads", [])
    insert = "INSERT INTO minedb.production_logs (date, mine_id, shift, tons_extracted, quality_grade) VALUES ('2025-03-04', 1, 'Day', 7, 5.0);"
    land(spark, folder, "insert_dump_lines", [(i, "a.sql", i, insert) for i in (1, 2)])
    land(spark, folder, "sensor_csv_lines", [])
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"), fallback=folder)
    runs.ingest_and_rebuild(spark, folder, store=store)
    got = {r.date.day: tuple(r)[1:] for r in runs.repair_replayed_loads(spark, folder, store=store).collect()}
    assert got == {1: (1, 0, 290, 190, 85, 85), 2: (0, 2, 5, 5, 75, 50), 4: (1, 0, 14, 7, 85, 85)}
    assert [store.read(t).count() for t in ("mines", "production_logs", "equipment_sensors")] == [1, 4, 3]
    assert runs.repair_replayed_loads(spark, folder, store=store).count() == 0
    stored = {r.date.day: r.total_production_daily for r in runs.ingest_and_rebuild(spark, folder, store=store).collect()}
    assert stored == {1: 190, 2: 5, 4: 7}


def brute_state(rows):
    """The last reading's status and the start of its unbroken run, by walking through all readings."""
    ordered = sorted({(when, status.strip().lower()) for when, _, status, *_ in rows})
    since, status = ordered[0]
    for when, current in ordered:
        if current != status:
            since, status = when, current
    return status, since, ordered[-1][0]


def test_machine_states_follow_late_rows_across_restarts(spark):
    draw = random.Random(5)
    for trial in range(3):
        rows = [(at(1) + dt.timedelta(hours=h), "HT-1", draw.choice(("active", "Active ") + ("idle",) * (h < 300 + trial)), 1.0, "x") for h in range(0, 600, 2)]
        rows += [(when, "HT-1", "idle", 1.0, "x") for when, *_ in draw.sample(rows[:150], 5)]
        # Each row arrives up to nine days late; some arrive twice.
        arriving = sorted(rows + draw.sample(rows, 20), key=lambda r: r[0] + dt.timedelta(hours=draw.uniform(0, 216)))
        seen = table(spark, "machine_latest_runs", [])
        for start in range(0, len(arriving), 80):
            batch = status_readings(table(spark, "equipment_sensors", arriving[start:start + 80]))
            for _ in range(2):  # a batch may run again
                kept = latest_runs(batch.unionByName(seen)).collect()
                seen = table(spark, "machine_latest_runs", kept)
            [state] = machine_states(seen).collect()
            assert tuple(state)[1:] == brute_state(arriving[:start + 80])
        assert len(kept) < 140  # ten days of readings and two more, not all


def test_stream_writes_machine_states_to_a_table(spark):
    folder, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    land(spark, folder, "equipment_assignments", [(1, "ht-1", 7, DAY), (2, "HT-1", 8, dt.date(2025, 3, 3)), (3, "HT-2", None, DAY)])
    store, settings = TableStore(spark, tempfile.mkdtemp(prefix="store-")), StreamSettings(out + "/o", out + "/c")
    reading = lambda when, status, machine="HT-1": (when, machine, status, 1.0, "x")
    land(spark, folder, "equipment_sensors", [reading(at(2, 1), "active"), reading(at(2, 3), "ACTIVE"), reading(at(2, 4), " "), reading(at(2, 4), None)])
    assert [tuple(r) for r in stream_machine_state(spark, folder, settings, store).collect()] == [("HT-1", "active", at(2, 1), at(2, 3), 7)]
    land(spark, folder, "equipment_sensors", [reading(at(2, 2), "idle"), reading(at(1), "active", "ht-2 "), reading(at(1), "idle", None)])
    stream_machine_state(spark, folder, settings, store)
    expected = [("HT-1", "active", at(2, 3), at(2, 3), 7), ("HT-2", "active", at(1), at(1), None)]
    assert sorted(map(tuple, store.read("machine_states").collect())) == expected


def test_hourly_stream_keeps_a_table_with_merged_sums(spark):
    folder, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    store, settings = TableStore(spark, tempfile.mkdtemp(prefix="store-")), StreamSettings(out + "/o", out + "/c", files_per_trigger=1)
    for part in (1, 2, 3):
        for fuel in (1.0, NAN, 3.0):
            land(spark, folder, "equipment_sensors", [(at(part, 5, 9), "HT-1", "active", fuel, "x"), (at(1, 5), "HT-1", "idle", 2.0, "x")])
        stream_equipment_hourly(spark, folder, settings, store)
        assert len(TableStore(spark, settings.output_dir).loads("equipment_hourly_sums")) == 1
    got = {r.window_start: tuple(r)[2:] for r in store.read("equipment_hourly").collect()}
    assert got == {at(1, 5): (12, 3, 2.0), at(2, 5): (3, 3, 2.0), at(3, 5): (3, 3, 2.0)}


def test_refreshes_appear_in_the_audit_trail(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    # A mean grade out of range fails the validation of every refresh.
    land(spark, folder, "production_logs", [(dt.date(2025, 4, d), 1, "Day", 10.0, 50.0) for d in (1, 2)])
    for name in ("equipment_sensors", "weather_payloads", "daily_production_metrics"):
        land(spark, folder, name, [])
    land(spark, folder, "kpi_validation_log", [(1, None, at(1), "checked by hand"), (2, 5, at(1), "earlier")])
    land(spark, folder, "kpi_refresh_dates", [(5, DAY)])
    spark.conf.set(STORE_DIR_CONF, tempfile.mkdtemp(prefix="lasting-"))
    try:
        for _ in range(2):
            kpi.refresh_date_range(spark, folder)
        trail = reports.kpi_refresh_audit_trail(spark, folder).collect()
        assert sorted((r.date, r.message) for r in trail) == [(DAY, "earlier")] + [
            (dt.date(2025, 4, d), "Found 2 days with invalid quality grades") for d in (1, 1, 2, 2)]
        assert len({r.refresh_id for r in trail}) == len({r.log_id for r in trail}) == 3
    finally:
        spark.conf.unset(STORE_DIR_CONF)
