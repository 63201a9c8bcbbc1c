"""Jobs that build, compare and store the daily KPI table.

``daily_metrics_rebuild`` replaces the whole stored table;
``refresh_date_range`` replaces only the dates of a freshly computed batch.
Both write through ``TableStore``: the new content is written as a new
version and committed last, so the previous table stays readable and intact
until then, and a rerun after a stop produces the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.columns import calendar_day
from shiftmetrics.operators import kpi
from shiftmetrics.operators.equipment import fleet_from_sums, reading_sums
from shiftmetrics.operators.production import positive_logs, production_from_sums, production_sums
from shiftmetrics.operators.quality import validation_log_entry, validation_report
from shiftmetrics.plans.common import AS_OF, RANGE_END, RANGE_START, read, store_for
from shiftmetrics.plans.equipment import _READINGS
from shiftmetrics.plans.production import DAILY_PRODUCTION_POSITIVE_SQL
from shiftmetrics.plans.weather import observed_weather, resolved_for_dates_sql
from shiftmetrics.sinks import catalog
from shiftmetrics.sinks.store import TableStore

KPI_TABLE = "daily_production_metrics"


def day_sums(st: TableStore, table: str) -> DataFrame:
    """Sums per date and part of ``production_logs`` or ``equipment_sensors``, as they are in the store.

    They are kept next to the table under the part's id, so only parts that came since the last call
    are read.
    """
    name, keep, sums = {
        "production_logs": ("production_day_sums", positive_logs, production_sums),
        "equipment_sensors": ("reading_day_sums", lambda rows: rows.withColumn("date", calendar_day("timestamp")), reading_sums),
    }[table]
    parts = st.parts(table)
    # As many rows as loads, with their names only.
    known = {r.part for r in st.read(name).select("part").distinct().collect()}
    new = {part: path for part, path in parts.items() if part not in known}
    if new:
        st.append(name, keep(st.read_parts(table, new)).groupBy("part", "date").agg(*sums()))
    return st.read(name).where(F.col("part").isin(list(parts)))


def rows_from_sums(spark: SparkSession, data_dir: str, production: DataFrame, readings: DataFrame, as_of: str) -> DataFrame:
    """Whole-table KPI rows out of the sums of ``day_sums``."""
    return kpi.rebuild_rows(production_from_sums(production), fleet_from_sums(readings), observed_weather(spark, data_dir), as_of)


def replace_kpis(spark: SparkSession, data_dir: str, st: TableStore, as_of: str) -> None:
    """Rebuild the stored KPI table from all production logs and readings in the store."""
    rows = rows_from_sums(spark, data_dir, day_sums(st, "production_logs"), day_sums(st, "equipment_sensors"), as_of)
    st.replace(KPI_TABLE, rows, sort_by=["date"])


def rebuild_rows(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Whole-table KPI rows from all logs, all readings and resolved weather (no write)."""
    return kpi.daily_metrics_rebuild(read(spark, data_dir, "production_logs"),
                                     read(spark, data_dir, "equipment_sensors"),
                                     observed_weather(spark, data_dir), as_of)


def daily_metrics_rebuild(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                          store: TableStore | None = None) -> DataFrame:
    """Rebuild the daily KPI table and replace the stored table with it.

    In a lasting store only logs and readings that came since the last rebuild are read.
    Returns the stored table as committed.
    """
    st = store_for(spark, data_dir, "daily_metrics_rebuild", store)
    replace_kpis(spark, data_dir, st, as_of)
    catalog.follow(st, KPI_TABLE)
    return st.read(KPI_TABLE)


def _rebuild_sql(as_of: str) -> str:
    return f"""
WITH p AS ({DAILY_PRODUCTION_POSITIVE_SQL}),
s AS (SELECT date, avg(act) * 100.0 AS util, avg(fuel) AS fuel FROM {_READINGS} r
      GROUP BY date),
k AS (SELECT p.date, p.total_production_daily,
             coalesce(p.average_quality_grade, 0.0) AS average_quality_grade,
             CASE WHEN s.date IS NULL THEN 85.0 ELSE s.util END AS equipment_utilization,
             CASE WHEN s.date IS NULL THEN 20.0 ELSE coalesce(s.fuel, 0.0) END AS fuel
      FROM p LEFT JOIN s ON p.date = s.date),
w AS ({resolved_for_dates_sql("SELECT date FROM k", as_of)})
SELECT k.date, k.total_production_daily, k.average_quality_grade, k.equipment_utilization,
       CASE WHEN k.fuel > 0 THEN k.fuel / k.total_production_daily * 1000 ELSE 2.5 END
           AS fuel_efficiency,
       w.precipitation_sum AS rainfall_mm, w.weather_impact
FROM k JOIN w ON k.date = w.date"""


DAILY_METRICS_REBUILD_SQL = _rebuild_sql(AS_OF)


def daily_metrics_range(spark: SparkSession, data_dir: str, start: str = RANGE_START,
                        end: str = RANGE_END, as_of: str = AS_OF) -> DataFrame:
    """Date-range KPI rows for [start, end]; nothing is written."""
    return kpi.daily_metrics_range(read(spark, data_dir, "production_logs"),
                                   read(spark, data_dir, "equipment_sensors"),
                                   observed_weather(spark, data_dir), start, end, as_of)


def _range_sql(start: str, end: str, as_of: str) -> str:
    return f"""
WITH p AS (
  SELECT date,
         sum(CASE WHEN tons_extracted > 0 AND NOT isnan(tons_extracted) THEN tons_extracted
                  ELSE 0 END) AS total_production_daily,
         avg(CASE WHEN isnan(quality_grade) THEN NULL ELSE quality_grade END)
             AS average_quality_grade
  FROM production_logs WHERE date BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY date),
md AS (SELECT date, equipment_id, avg(act) * 100.0 AS util, avg(fuel) AS fuel
       FROM {_READINGS} r
       WHERE equipment_id IS NOT NULL AND date BETWEEN DATE '{start}' AND DATE '{end}'
       GROUP BY date, equipment_id),
m AS (SELECT date, avg(util) AS util, avg(fuel) AS fuel FROM md GROUP BY date),
k AS (SELECT p.*, m.util AS equipment_utilization, m.fuel FROM p LEFT JOIN m ON p.date = m.date),
w AS ({resolved_for_dates_sql("SELECT date FROM k", as_of)})
SELECT k.date, k.total_production_daily, k.average_quality_grade, k.equipment_utilization,
       CASE WHEN k.total_production_daily > 0 THEN k.fuel / k.total_production_daily ELSE 0.0 END
           AS fuel_efficiency,
       coalesce(w.precipitation_sum, 0.0) AS rainfall_mm,
       CASE WHEN coalesce(w.precipitation_sum, 0.0) > 10 THEN 'High Rain'
            WHEN coalesce(w.precipitation_sum, 0.0) > 0 THEN 'Low Rain' ELSE 'No Rain' END
           AS weather_impact
FROM k JOIN w ON k.date = w.date"""


DAILY_METRICS_RANGE_SQL = _range_sql(RANGE_START, RANGE_END, AS_OF)


def kpi_definition_diff(spark: SparkSession, data_dir: str, start: str = RANGE_START,
                        end: str = RANGE_END, as_of: str = AS_OF) -> DataFrame:
    """Whole-table and date-range KPI definitions side by side per date of the range."""
    return kpi.kpi_definition_diff(rebuild_rows(spark, data_dir, as_of),
                                   daily_metrics_range(spark, data_dir, start, end, as_of),
                                   start, end)


KPI_DEFINITION_DIFF_SQL = f"""
WITH r AS (SELECT * FROM ({DAILY_METRICS_REBUILD_SQL}) x
           WHERE date BETWEEN DATE '{RANGE_START}' AND DATE '{RANGE_END}'),
g AS ({DAILY_METRICS_RANGE_SQL})
SELECT coalesce(r.date, g.date) AS date,
       r.total_production_daily AS rebuild_total, g.total_production_daily AS range_total,
       r.average_quality_grade AS rebuild_grade, g.average_quality_grade AS range_grade,
       r.equipment_utilization AS rebuild_utilization,
       g.equipment_utilization AS range_utilization,
       r.fuel_efficiency AS rebuild_fuel_efficiency, g.fuel_efficiency AS range_fuel_efficiency
FROM r FULL OUTER JOIN g ON r.date = g.date"""


def refresh_date_range(spark: SparkSession, data_dir: str, start: str = RANGE_START,
                       end: str = RANGE_END, as_of: str = AS_OF,
                       store: TableStore | None = None) -> DataFrame:
    """Refresh the stored KPI table for [start, end].

    1. Compute the date-range batch and stage it as a table, so validation and
       the merge read the same rows without recomputing them.
    2. Validate the batch; a failing validation appends one audit record, under the
       refresh's id like the dates it covers, and never blocks the write.
    3. Replace exactly the batch's dates: other stored rows, even inside the
       range, survive unchanged.
    All of it counts at once, so a stopped refresh leaves nothing behind.
    Returns the stored table after the refresh.
    """
    st = store_for(spark, data_dir, "refresh_date_range", store)
    # Random 63-bit numbers, so that refreshes at the same time need not agree on the next one.
    refresh_id, log_id = (F.lit(uuid.uuid4().int >> 65) for _ in range(2))
    with st.together() as run:
        run.replace("kpi_refresh_batch", daily_metrics_range(spark, data_dir, start, end, as_of))
        batch = run.read("kpi_refresh_batch")
        run.append("kpi_refresh_dates", batch.select(refresh_id.alias("refresh_id"), "date"))
        run.append("kpi_validation_log", validation_log_entry(validation_report(batch)).select(
            log_id.alias("log_id"), refresh_id.alias("refresh_id"), "logged_at", "message"))
        run.replace(KPI_TABLE, kpi.replace_batch_dates(run.read(KPI_TABLE), batch), sort_by=["date"])
    catalog.follow(st, KPI_TABLE)
    return st.read(KPI_TABLE)


REFRESH_DATE_RANGE_SQL = f"""
WITH b AS ({DAILY_METRICS_RANGE_SQL})
SELECT * FROM daily_production_metrics WHERE date NOT IN (SELECT date FROM b)
UNION ALL
SELECT * FROM b"""


def stale_kpi_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates whose stored KPI row no longer agrees with the production logs, for a refresh."""
    return kpi.stale_kpi_dates(stored_kpis(spark, data_dir), read(spark, data_dir, "production_logs"))


STALE_KPI_DATES_SQL = """
WITH s AS (
  SELECT date, count(*) AS n, max(CASE WHEN isnan(total_production_daily) THEN NULL ELSE total_production_daily END) AS total
  FROM daily_production_metrics GROUP BY date),
p AS (
  SELECT date, sum(CASE WHEN tons_extracted > 0 AND NOT isnan(tons_extracted) THEN tons_extracted ELSE 0 END) AS source_total
  FROM production_logs GROUP BY date)
SELECT * FROM (
  SELECT date,
         CASE WHEN n IS NULL THEN CASE WHEN source_total > 0 THEN 'missing' END
              WHEN source_total IS NULL THEN 'orphan' WHEN n > 1 THEN 'repeated'
              WHEN total IS NULL OR abs(total - source_total) > 0.01 THEN 'differs' END AS reason,
         coalesce(n, 0) AS stored_rows, CASE WHEN n = 1 THEN total END AS stored_total, source_total
  FROM s FULL JOIN p USING (date)) x
WHERE reason IS NOT NULL"""


def stored_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, KPI_TABLE)

