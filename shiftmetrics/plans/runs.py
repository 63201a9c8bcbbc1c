"""Whole runs from landed files to the daily KPI table.

A run appends to several tables and replaces the KPI table in one change: readers
see all of it or nothing, so stored KPIs always follow from exactly the files
loaded, and a stopped run is simply repeated.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.parts import parts_for
from shiftmetrics.operators.kpi import replace_batch_dates
from shiftmetrics.plans.common import AS_OF, read, store_for
from shiftmetrics.plans.ingest import INGEST_DUMP_PRODUCTION_SQL, INGEST_SENSOR_CSV_SQL, load_dump, load_readings
from shiftmetrics.plans.kpi import DAILY_METRICS_REBUILD_SQL, KPI_TABLE, day_sums, replace_kpis, rows_from_sums
from shiftmetrics.plans.weather import observed_weather
from shiftmetrics.sinks import catalog
from shiftmetrics.sinks.store import TableStore
from shiftmetrics.sources.tables import has_table


def load_landed(spark: SparkSession, data_dir: str, st: TableStore) -> None:
    """Append the rows of all landed files that the store doesn't hold yet to their tables."""
    lines = read(spark, data_dir, "insert_dump_lines")
    for table in ("mines", "production_logs"):
        load_dump(st, lines, table)
    if has_table(spark, data_dir, "sensor_csv_lines"):
        load_readings(st, read(spark, data_dir, "sensor_csv_lines"))
    else:
        warnings.warn("no sensor_csv_lines landed; going on with the stored readings", stacklevel=2)


def ingest_and_rebuild(spark: SparkSession, data_dir: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Load the landed dump and sensor files, then rebuild the whole KPI table from everything loaded.

    Files loaded before are skipped, and malformed lines go to quarantine. Returns the stored table.
    """
    st = store_for(spark, data_dir, "ingest_and_rebuild", store)
    with st.together() as run:
        load_landed(spark, data_dir, run)
        replace_kpis(spark, data_dir, run, as_of)
    catalog.follow(st, *catalog.TABLES)
    return st.read(KPI_TABLE)


def _with_landed_sql(sql: str) -> str:
    """``sql`` over production logs and readings that include the landed ones."""
    return f"""
WITH all_logs AS (
  SELECT date, mine_id, shift, tons_extracted, quality_grade FROM production_logs
  UNION ALL SELECT date, mine_id, shift, tons_extracted, quality_grade FROM ({INGEST_DUMP_PRODUCTION_SQL}) d),
all_readings AS (
  SELECT "timestamp", equipment_id, status, fuel_consumption, maintenance_alert FROM equipment_sensors
  UNION ALL SELECT "timestamp", equipment_id, status, fuel_consumption, CAST(maintenance_alert AS VARCHAR) FROM ({INGEST_SENSOR_CSV_SQL}) c)
SELECT * FROM ({sql.replace("FROM production_logs", "FROM all_logs").replace("FROM equipment_sensors", "FROM all_readings")}) k"""


INGEST_AND_REBUILD_SQL = _with_landed_sql(DAILY_METRICS_REBUILD_SQL)

# KPIs that an update is compared by, with the names they take in the report.
COMPARED = {"total": "total_production_daily", "grade": "average_quality_grade", "utilization": "equipment_utilization",
            "fuel_efficiency": "fuel_efficiency"}


def incremental_kpi_update(spark: SparkSession, data_dir: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Load newly landed files and bring only the KPI dates they touch up to date.

    Returns one row per touched date that produced: the landed positive logs and readings, and each KPI
    before and after. Earlier loads are not read again; their sums per date are kept.
    """
    st = store_for(spark, data_dir, "incremental_kpi_update", store)
    tables = ("production_logs", "equipment_sensors")
    with st.together() as run:
        old = [list(run.parts(t)) for t in tables]
        load_landed(spark, data_dir, run)
        sums = [day_sums(run, t) for t in tables]
        logs, readings = [s.where(~F.col("part").isin(parts)) for s, parts in zip(sums, old)]
        touched = (logs.groupBy("date").agg(F.sum("shifts").alias("landed_logs"))
                   .join(readings.groupBy("date").agg(F.sum("readings").alias("landed_readings")), "date", "full_outer"))
        dates = touched.select("date")
        sums = [s.join(dates, "date", "left_semi") for s in sums]
        after = rows_from_sums(spark, data_dir, *sums, as_of)
        before = rows_from_sums(spark, data_dir, *[s.where(F.col("part").isin(parts)) for s, parts in zip(sums, old)], as_of)
        run.replace(KPI_TABLE, replace_batch_dates(run.read(KPI_TABLE), after), sort_by=["date"])
    catalog.follow(st, *catalog.TABLES)
    figures = [F.col(f"{when}.{column}").alias(f"{when}_{name}") for name, column in COMPARED.items() for when in ("before", "after")]
    return (touched.join(after.alias("after"), "date").join(before.alias("before"), "date", "left")
            .select("date", F.coalesce("landed_logs", F.lit(0)).alias("landed_logs"), F.coalesce("landed_readings", F.lit(0)).alias("landed_readings"),
                    *figures))


INCREMENTAL_KPI_UPDATE_SQL = f"""
WITH l AS (SELECT date, count(*) AS n FROM ({INGEST_DUMP_PRODUCTION_SQL}) d
           WHERE tons_extracted > 0 AND NOT isnan(tons_extracted) GROUP BY date),
r AS (SELECT CAST("timestamp" AS DATE) AS date, count(*) AS n FROM ({INGEST_SENSOR_CSV_SQL}) c GROUP BY 1)
SELECT a.date, coalesce(l.n, 0) AS landed_logs, coalesce(r.n, 0) AS landed_readings,
       {", ".join(f"b.{c} AS before_{n}, a.{c} AS after_{n}" for n, c in COMPARED.items())}
FROM ({INGEST_AND_REBUILD_SQL}) a
LEFT JOIN l ON l.date = a.date LEFT JOIN r ON r.date = a.date LEFT JOIN ({DAILY_METRICS_REBUILD_SQL}) b ON b.date = a.date
WHERE l.n > 0 OR r.n > 0"""


def repair_replayed_loads(spark: SparkSession, data_dir: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Remove rows that replayed loads stored again, and rebuild the KPIs from what is left.

    Rows are repeats only if all their columns are equal; corrections stay. Returns, per date that lost
    production logs or readings, their number with output and utilization before and after.
    """
    st = store_for(spark, data_dir, "repair_replayed_loads", store)
    days = {"production_logs": "date", "equipment_sensors": "timestamp"}

    # Columns that repeats agree in and that spread the rows.
    keys = {"mines": ["mine_id"], "production_logs": ["date", "mine_id", "shift"], "equipment_sensors": ["timestamp", "equipment_id"]}

    def removed(stored: DataFrame, left: DataFrame, name: str) -> DataFrame:
        """Rows that each date lost, out of ``date, n`` before and after."""
        both = stored.select("date", "n").unionByName(left.select("date", (-F.col("n")).alias("n")))
        return both.groupBy("date").agg(F.sum("n").alias(name)).where(F.col(name) > 0)

    def logs_per_day(run: TableStore) -> DataFrame:
        return run.read("production_logs").groupBy("date").agg(F.count("*").alias("n"))

    def readings_per_day(sums: DataFrame) -> DataFrame:
        return sums.select("date", F.col("readings").alias("n"))

    with st.together() as run:
        stored_logs = logs_per_day(run)
        stored = [day_sums(run, t) for t in days]
        before = rows_from_sums(spark, data_dir, *stored, as_of)
        for table in keys:
            files = run.read("loaded_files").where((F.col("target") == table) & F.col("load_id").isin(run.loads(table))).select("file_name").distinct()
            # Few rows repeat, so they are dealt out before they are compared.
            rows = run.read(table)
            run.replace(table, rows.repartition(parts_for(rows), *keys[table]).distinct(), sort_by=[days[table]] if table in days else None)
            # The new version is one load; it holds the files of all loads before it.
            [load] = run.loads(table)
            run.append("loaded_files", files.select(F.lit(table).alias("target"), F.lit(load).alias("load_id"), "file_name"))
        replace_kpis(spark, data_dir, run, as_of)
        after = run.read(KPI_TABLE)
        logs = removed(stored_logs, logs_per_day(run), "removed_logs")
        # The sums that the KPIs follow from count the readings, so those are not read again.
        readings = removed(readings_per_day(stored[1]), readings_per_day(day_sums(run, "equipment_sensors")), "removed_readings")
    catalog.follow(st, *catalog.TABLES)
    total, utilization = "total_production_daily", "equipment_utilization"
    return (logs.join(readings, "date", "full_outer").join(before.alias("b"), "date", "left").join(after.alias("a"), "date", "left")
            .select("date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("removed_logs", "removed_readings")],
                    F.col(f"b.{total}").alias("before_total"),
                    # Equal rows summed in another order may differ in the last digit.
                    F.least(f"a.{total}", f"b.{total}").alias("after_total"),
                    F.col(f"b.{utilization}").alias("before_utilization"), F.col(f"a.{utilization}").alias("after_utilization")))


REPAIR_REPLAYED_LOADS_SQL = f"""
WITH once_logs AS (SELECT DISTINCT * FROM production_logs),
once_readings AS (SELECT DISTINCT * FROM equipment_sensors),
l AS (SELECT date, count(*) AS n FROM (SELECT date FROM production_logs EXCEPT ALL SELECT date FROM once_logs) x GROUP BY date),
r AS (SELECT date, count(*) AS n FROM (SELECT CAST("timestamp" AS DATE) AS date FROM equipment_sensors
                                       EXCEPT ALL SELECT CAST("timestamp" AS DATE) FROM once_readings) x GROUP BY date)
SELECT date, coalesce(l.n, 0) AS removed_logs, coalesce(r.n, 0) AS removed_readings,
       b.total_production_daily AS before_total, a.total_production_daily AS after_total,
       b.equipment_utilization AS before_utilization, a.equipment_utilization AS after_utilization
FROM l FULL JOIN r USING (date) LEFT JOIN ({DAILY_METRICS_REBUILD_SQL}) b USING (date)
LEFT JOIN ({DAILY_METRICS_REBUILD_SQL.replace("FROM production_logs", "FROM once_logs").replace("FROM equipment_sensors", "FROM once_readings")}) a USING (date)"""


def publish_catalog_tables(spark: SparkSession, data_dir: str, database: str | None = None, store: TableStore | None = None) -> DataFrame:
    """Publish the five tables in a catalog database, so that dashboards can query them by name in SQL.

    Observed weather is brought up to date first. Returns one row per column, read back by name: its
    place, type and non-null values, and the table's rows.
    """
    st = store_for(spark, data_dir, "publish_catalog_tables", store)
    st.replace("weather_data", observed_weather(spark, data_dir), sort_by=["date"])
    return catalog.profile(spark, catalog.publish(st, database))
