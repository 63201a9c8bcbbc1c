"""Table store semantics, and streaming jobs fed file by file with late rows and a restart."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shiftmetrics.operators.equipment import fleet_daily_pooled
from shiftmetrics.operators.production import daily_production_positive
from shiftmetrics.sinks.store import TableStore
from shiftmetrics.sources.tables import read_table, schema_of
from shiftmetrics.streaming.jobs import (
    StreamSettings,
    stream_fleet_daily,
    stream_production_daily,
    stream_sensor_csv_ingest,
)
from shiftmetrics.sources.sensor_csv import parse_sensor_csv


def kpi(spark, days, label):
    rows = [(dt.date(2025, 6, d), float(d), 5.0, 50.0, 1.0, 1.0, label) for d in days]
    return spark.createDataFrame(rows, schema_of("daily_production_metrics"))


def test_replace_keeps_old_version_until_commit(spark):
    st = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert st.read("daily_production_metrics").count() == 0
    v1 = st.replace("daily_production_metrics", kpi(spark, [1, 2], "a"))
    v2 = st.replace("daily_production_metrics", kpi(spark, [3], "b"))
    assert (v1, v2) == (1, 2)
    assert [r.weather_impact for r in st.read("daily_production_metrics").collect()] == ["b"]
    # An uncommitted version (a stopped rewrite) is ignored and reused by the rerun.
    kpi(spark, [9], "partial").write.parquet(f"{st.table_dir('daily_production_metrics')}"
                                            "/v=3/load=0")
    assert [r.weather_impact for r in st.read("daily_production_metrics").collect()] == ["b"]
    assert st.replace("daily_production_metrics", kpi(spark, [4], "c")) == 3
    assert [r.weather_impact for r in st.read("daily_production_metrics").collect()] == ["c"]


def test_append_is_idempotent_per_load(spark, sf001):
    st = TableStore(spark, tempfile.mkdtemp(prefix="store-"), fallback=sf001)
    base = read_table(spark, sf001, "mines").count()
    extra = spark.createDataFrame([(999, "MINE999", "Test Pit", None, "Active")],
                                  schema_of("mines"))
    st.append("mines", extra, load_id="batch-1")
    st.append("mines", extra, load_id="batch-1")
    assert st.read("mines").count() == base + 1
    st.append("mines", extra, load_id="batch-2")
    assert st.read("mines").count() == base + 2


def test_stream_fleet_daily_matches_batch_with_late_rows_and_restart(spark, sf001):
    readings = read_table(spark, sf001, "equipment_sensors")
    landing = tempfile.mkdtemp(prefix="landing-")
    target = os.path.join(landing, "equipment_sensors")
    # Land the table in arrival order as 4 files; the last one arrives after a restart.
    indexed = readings.withColumn("_i", F.monotonically_increasing_id()).cache()
    ids = [r[0] for r in indexed.select("_i").orderBy("_i").collect()]
    n = len(ids)
    bounds = [ids[n * p // 4] for p in range(4)] + [ids[-1] + 1]

    def land(p):
        (indexed.where((F.col("_i") >= bounds[p]) & (F.col("_i") < bounds[p + 1]))
         .drop("_i").coalesce(1).write.mode("append").parquet(target))

    for p in range(3):
        land(p)
    out = tempfile.mkdtemp(prefix="stream-")
    settings = StreamSettings(output_dir=out + "/output", checkpoint_dir=out + "/checkpoint")
    stream_fleet_daily(spark, landing, settings)
    land(3)
    result = stream_fleet_daily(spark, landing, settings)
    expected = fleet_daily_pooled(readings)
    a = sorted((r.date, r.readings, round(r.utilization, 9)) for r in result.collect())
    b = sorted((r.date, r.readings, round(r.utilization, 9)) for r in expected.collect())
    assert a == b


def test_stream_production_daily_matches_batch(spark, odd):
    out = tempfile.mkdtemp(prefix="stream-")
    settings = StreamSettings(output_dir=out + "/o", checkpoint_dir=out + "/c")
    got = stream_production_daily(spark, odd, settings)
    exp = daily_production_positive(read_table(spark, odd, "production_logs"))
    a = sorted((r.date, round(r.total_production_daily, 6), r.shifts_count) for r in got.collect())
    b = sorted((r.date, round(r.total_production_daily, 6), r.shifts_count) for r in exp.collect())
    assert a == b


def test_stream_csv_ingest_matches_batch(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-")
    settings = StreamSettings(output_dir=out + "/o", checkpoint_dir=out + "/c")
    got = stream_sensor_csv_ingest(spark, sf001, settings)
    exp, _ = parse_sensor_csv(read_table(spark, sf001, "sensor_csv_lines"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in exp.collect())


def test_seed_loads_only_empty_tables_and_reruns_load_nothing(spark, sf001):
    from shiftmetrics.plans.ingest import seed_if_empty
    st = TableStore(spark, tempfile.mkdtemp(prefix="seed-"))
    # Production is already present; mines and readings are empty.
    st.append("production_logs", read_table(spark, sf001, "production_logs"), load_id="existing")
    first = {r.table_name: r for r in seed_if_empty(spark, sf001, store=st).collect()}
    assert first["production_logs"].rows_loaded == 0
    assert first["production_logs"].rows_before > 0
    assert first["mines"].rows_before == 0 and first["mines"].rows_loaded > 0
    assert first["equipment_sensors"].rows_before == 0
    assert first["equipment_sensors"].rows_loaded > 0
    again = {r.table_name: r for r in seed_if_empty(spark, sf001, store=st).collect()}
    for name, row in again.items():
        assert row.rows_loaded == 0 and row.rows_before == first[name].rows_after
