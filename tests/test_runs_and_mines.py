"""Whole runs that are stopped and repeated, sums kept per load, as-of joins and stale dates, on made-up rows."""

import datetime as dt
import os
import tempfile

import pytest

from shiftmetrics.operators.kpi import stale_kpi_dates
from shiftmetrics.operators.mines import mine_daily_metrics, production_by_mine_status
from shiftmetrics.plans import kpi, production, reports, runs
from shiftmetrics.sinks.store import TableStore
from shiftmetrics.sources.tables import schema_of

DAY = dt.date(2025, 3, 1)


def table(spark, name, rows):
    return spark.createDataFrame(rows, schema_of(name))


def land(spark, folder, name, rows):
    table(spark, name, rows).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def insert(number, day, tons, name="a.sql"):
    return number, name, number, ("INSERT INTO minedb.production_logs (date, mine_id, shift, tons_extracted, quality_grade) "
                                  f"VALUES ('{day}', 1, 'Day', {tons}, 5.0);")


def csv(number, text, name="a.csv"):
    return number, name, number, text


HEADER = "timestamp,equipment_id,status,fuel_consumption,maintenance_alert"


@pytest.fixture
def landing(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    land(spark, folder, "production_logs", [(DAY, 1, "Day", 100.0, 4.0), (DAY, 1, "Night", -1.0, 9.0)])
    land(spark, folder, "equipment_sensors", [(dt.datetime(2025, 3, 1, h), "HT-1", "active", 10.0, "True") for h in range(3)])
    land(spark, folder, "weather_payloads", [(1, dt.datetime(2025, 3, 2), DAY, "{}")])
    land(spark, folder, "daily_production_metrics", [(DAY, 1.0, 1.0, 1.0, 1.0, 1.0, "old"), (dt.date(2020, 1, 1), 7.0, 1.0, 1.0, 1.0, 1.0, "old")])
    land(spark, folder, "insert_dump_lines", [insert(1, DAY, 50), insert(2, dt.date(2025, 3, 2), 30), insert(3, DAY, "what")])
    land(spark, folder, "sensor_csv_lines", [csv(1, HEADER), csv(2, "2025-03-01 09:00:00,HT-1,idle,2.0,True"), csv(3, "cut")])
    return folder


CONTENT = ("mines", "production_logs", "equipment_sensors", "loaded_files", "dump_quarantine", "sensor_csv_quarantine", "daily_production_metrics")


def content(store):
    return {name: sorted(map(str, store.read(name).collect())) for name in CONTENT}


def test_a_stopped_run_changes_nothing_and_is_repeated(spark, landing, monkeypatch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"), fallback=landing)
    before, write, touch = content(store), TableStore._write_load, TableStore._touch
    steps = []

    def stop_at(step, real):
        def stopping(self, *args):
            steps.append(args)
            if len(steps) == step:
                raise InterruptedError
            real(self, *args)
        return stopping

    for step in (1, 6, 12, 16):
        steps.clear()
        with monkeypatch.context() as patch:
            patch.setattr(TableStore, "_write_load", stop_at(step, write))
            patch.setattr(TableStore, "_touch", stop_at(step, touch))
            with pytest.raises(InterruptedError):
                runs.ingest_and_rebuild(spark, landing, store=store)
        assert content(store) == before
    kpis = {r.date: r for r in runs.ingest_and_rebuild(spark, landing, store=store).collect()}
    assert sorted(kpis) == [DAY, dt.date(2025, 3, 2)]
    assert kpis[DAY].total_production_daily == 150 and kpis[DAY].equipment_utilization == 75 and kpis[DAY].average_quality_grade == 4.5
    after = content(store)
    assert [len(after[n]) for n in CONTENT] == [0, 4, 4, 3, 1, 1, 2]
    runs.ingest_and_rebuild(spark, landing, store=store)
    assert content(store) == after


def test_leftovers_of_a_stopped_change_never_count(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    pit = lambda i: table(spark, "mines", [(i, "M", "Pit", None, None)])
    with pytest.raises(InterruptedError), store.together() as change:
        change.append("mines", pit(1), load_id="a")
        change.replace("mines", pit(2))
        assert [r.mine_id for r in change.read("mines").collect()] == [2]
        raise InterruptedError
    assert store.read("mines").count() == 0 and store.loads("mines") == []
    store.append("mines", pit(3), load_id="a")
    with store.together() as change:
        change.append("mines", pit(4), load_id="b")
        assert store.read("mines").count() == 1
    assert sorted(r.mine_id for r in store.read("mines").collect()) == [3, 4] and store.loads("mines") == ["a", "b"]


def test_rebuilds_and_updates_read_new_loads_only(spark, landing):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"), fallback=landing)
    runs.ingest_and_rebuild(spark, landing, store=store)
    # Were an old load read again, these rows in its place would show.
    [old] = [path for part, path in store.parts("production_logs").items() if not part.startswith("landed-")]
    table(spark, "production_logs", [(DAY, 1, "Day", 9999.0, 1.0)]).write.mode("overwrite").parquet(old)
    land(spark, landing, "insert_dump_lines", [insert(9, dt.date(2025, 3, 2), 70, "b.sql")])
    changed = runs.incremental_kpi_update(spark, landing, store=store).collect()
    assert [(r.date.day, r.landed_logs, r.landed_readings, r.before_total, r.after_total) for r in changed] == [(2, 1, 0, 30, 100)]
    stored = {r.date: r.total_production_daily for r in store.read("daily_production_metrics").collect()}
    assert stored == {DAY: 150, dt.date(2025, 3, 2): 100}
    assert {r.date: r.total_production_daily for r in kpi.daily_metrics_rebuild(spark, landing, store=store).collect()} == stored


def test_runs_go_on_without_sensor_files(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    land(spark, folder, "insert_dump_lines", [insert(1, DAY, 50)])
    land(spark, folder, "weather_payloads", [])
    with pytest.warns(UserWarning, match="no sensor_csv_lines"):
        [row] = runs.ingest_and_rebuild(spark, folder).collect()
    assert (row.total_production_daily, row.equipment_utilization) == (50, 85)


def test_machines_count_for_the_mine_they_work_at(spark):
    logs = table(spark, "production_logs", [(dt.date(2025, 3, d), m, "Day", 10.0, 5.0) for d in (1, 5, 9) for m in (1, 2)]
                 + [(DAY, 3, "Day", None, float("nan"))])
    moves = table(spark, "equipment_assignments", [
        (1, "HT-1", 1, DAY), (2, "ht-1 ", 2, dt.date(2025, 3, 5)),  # moved on the 5th
        (4, "HT-2", 2, DAY), (3, "HT-2", 1, DAY),  # two on one day: the larger id corrects
        (5, "HT-2", None, dt.date(2025, 3, 9)),  # withdrawn on the 9th
        (6, "HT-3", 1, dt.date(2025, 3, 9))])  # nowhere before the 9th; HT-4 never
    readings = table(spark, "equipment_sensors", [
        (dt.datetime(2025, 3, d, h), machine, "active" if h < active else "idle", fuel, "False") for d in (1, 5, 9) for h in range(2)
        for machine, active, fuel in ((" ht-1", 2, 20.0), ("HT-2", 1, 40.0), ("HT-3", 0, None), ("HT-4", 2, 1.0))])
    got = {(r.mine_id, r.date.day): (r.equipment_utilization, r.fuel_efficiency) for r in mine_daily_metrics(logs, readings, moves).collect()}
    assert got == {(1, 1): (100, 2), (2, 1): (50, 4), (1, 5): (None, None), (2, 5): (75, 3), (1, 9): (0, None), (2, 9): (100, 2), (3, 1): (None, 0)}


def test_status_is_the_one_at_the_end_of_the_day(spark):
    logs = table(spark, "production_logs", [(dt.date(2025, 3, d), 1, "Day", 10.0, 5.0) for d in (1, 2, 3)])
    change = lambda i, status, *at: (i, 1, "M", "Pit", None, status, dt.datetime(2025, 3, *at))
    versions = table(spark, "mine_versions", [
        change(1, "active", 2, 23, 59, 59), change(2, "CLOSED ", 3, 0, 0, 0), change(4, " ", 3, 5), change(3, "Active", 3, 5)])
    got = {r.operational_status: (r.days, r.first_date.day) for r in production_by_mine_status(logs, versions).collect()}
    assert got == {None: (2, 1), "Active": (1, 2)}


def test_each_reason_for_a_stale_date(spark):
    day = lambda d: dt.date(2025, 3, d)
    stored = table(spark, "daily_production_metrics", [(day(d), total, 5.0, 50.0, 1.0, 1.0, "Clear") for d, total in (
        (2, 5.0), (3, 10.0), (3, 10.0), (4, 11.0), (5, float("nan")), (6, 10.009), (7, 0.0))])
    logs = table(spark, "production_logs", [(day(d), 1, "Day", tons, 5.0) for d, tons in (
        (1, 10.0), (3, 10.0), (4, 10.0), (5, 10.0), (6, 10.0), (7, -3.0), (8, None))])
    got = {r.date.day: (r.reason, r.stored_rows, r.stored_total, r.source_total) for r in stale_kpi_dates(stored, logs).collect()}
    assert got == {1: ("missing", 0, None, 10), 2: ("orphan", 1, 5, None), 3: ("repeated", 2, None, 10), 4: ("differs", 1, 11, 10),
                   5: ("differs", 1, None, 10)}


def test_published_tables_follow_a_rebuild(spark, landing):
    land(spark, landing, "mines", [(1, "MINE001", "Pit", None, "Active")] * 2)
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"), fallback=landing)
    ask = lambda sql: [tuple(r) for r in spark.sql(sql).collect()]
    for _ in range(2):
        columns = runs.publish_catalog_tables(spark, landing, "test_mines", store).collect()
        got = {(r.table_name, r.column_name): tuple(r)[2:] for r in columns}
        assert len(columns) == len(got) == 5 + 5 + 5 + 3 + 7
        assert got["mines", "location"] == (4, "string", 2, 0) and got["production_logs", "date"] == (1, "date", 2, 2)
        assert got["equipment_sensors", "maintenance_alert"] == (5, "boolean", 3, 3)
        assert got["equipment_sensors", "timestamp"] == (1, "timestamp_ntz", 3, 3) and got["weather_data", "date"] == (1, "date", 0, 0)
    totals = "SELECT total_production_daily FROM test_mines.daily_production_metrics ORDER BY 1"
    assert ask(totals) == [(1,), (7,)]
    spark.conf.set("spark.shiftmetrics.database", "test_mines")
    try:
        kpi.daily_metrics_rebuild(spark, landing)  # another store
        assert ask(totals) == [(1,), (7,)]
        runs.ingest_and_rebuild(spark, landing, store=store)
        assert ask(totals) == [(30,), (150,)]
        assert ask("SELECT count(*) FROM test_mines.production_logs") == [(4,)]
        spark.sql("USE test_mines")
        for sql in (reports.RAINFALL_VS_PRODUCTION_SQL, reports.PRODUCTION_TREND_SQL, production.MINE_PERFORMANCE_SQL):
            ask(sql)
    finally:
        spark.sql("USE default")
        spark.conf.unset("spark.shiftmetrics.database")
