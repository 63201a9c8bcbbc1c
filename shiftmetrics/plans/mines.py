"""Jobs that report per mine, by the machines, weather and status it had at the time.

The ``*_SQL`` constants state the same results as plain SQL over tables of the
same names; tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftmetrics.operators import mines
from shiftmetrics.operators.weather import weather_latest_observation
from shiftmetrics.plans.common import read
from shiftmetrics.plans.production import MINE_DAILY_PRODUCTION_SQL
from shiftmetrics.plans.weather import WEATHER_JSON_FLATTEN_SQL
from shiftmetrics.sources import weather as source

# Tonnage with missing and negative figures as 0.
_TONS = "CASE WHEN tons_extracted > 0 AND NOT isnan(tons_extracted) THEN tons_extracted ELSE 0 END"
_MACHINE = r"upper(regexp_replace(equipment_id, '^\s+|\s+$', '', 'g'))"


def _working_at_sql(machine_days: str) -> str:
    """Rows of ``machine_days(machine, date, ...)`` with the mine of the machine's latest assignment."""
    return f"""(
  SELECT * FROM (
    SELECT d.*, a.mine_id, row_number() OVER (PARTITION BY d.machine, d.date
                                              ORDER BY a.valid_from DESC, a.assignment_id DESC) AS turn
    FROM ({machine_days}) d
    JOIN (SELECT {_MACHINE} AS machine, * FROM equipment_assignments) a
      ON a.machine = d.machine AND a.valid_from <= d.date) w
  WHERE turn = 1 AND mine_id IS NOT NULL)"""


def mine_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs per mine, with utilization and fuel of the machines that worked there that day."""
    return mines.mine_daily_metrics(read(spark, data_dir, "production_logs"), read(spark, data_dir, "equipment_sensors"),
                                    read(spark, data_dir, "equipment_assignments"))


MINE_DAILY_METRICS_SQL = f"""
WITH p AS (
  SELECT mine_id, date, sum({_TONS}) AS total_production,
         avg(CASE WHEN isnan(quality_grade) THEN NULL ELSE quality_grade END) AS average_quality_grade
  FROM production_logs GROUP BY ALL),
m AS (
  SELECT mine_id, date, avg(utilization) AS equipment_utilization, avg(fuel) AS fuel FROM {_working_at_sql(f'''
    SELECT {_MACHINE} AS machine, CAST("timestamp" AS DATE) AS date,
           avg(CASE WHEN status = 'active' THEN 1 ELSE 0 END) * 100.0 AS utilization,
           avg(CASE WHEN isnan(fuel_consumption) THEN NULL ELSE fuel_consumption END) AS fuel
    FROM equipment_sensors WHERE equipment_id IS NOT NULL GROUP BY ALL''')} x GROUP BY ALL)
SELECT p.*, equipment_utilization, CASE WHEN total_production > 0 THEN fuel / total_production ELSE 0.0 END AS fuel_efficiency
FROM p LEFT JOIN m USING (mine_id, date)"""


def mine_fuel_per_ton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litres of fuel burnt per ton at each mine and month."""
    return mines.mine_fuel_per_ton(read(spark, data_dir, "production_logs"), read(spark, data_dir, "equipment_sensors"),
                                   read(spark, data_dir, "equipment_assignments"))


MINE_FUEL_PER_TON_SQL = f"""
WITH r AS (
  SELECT {_MACHINE} AS machine, "timestamp" AS seen_at, max(fuel_consumption) AS rate FROM equipment_sensors
  WHERE equipment_id IS NOT NULL AND fuel_consumption >= 0 AND NOT isnan(fuel_consumption) AND fuel_consumption <> 9999
  GROUP BY ALL),
h AS (
  SELECT machine, CAST(seen_at AS DATE) AS date,
         rate * CASE WHEN hours > 24 THEN 24 ELSE hours END AS litres
  FROM (SELECT *, date_diff('microsecond', seen_at, lead(seen_at) OVER (PARTITION BY machine ORDER BY seen_at)) / 3.6e9 AS hours FROM r) r),
b AS (
  SELECT mine_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(litres) AS litres FROM {_working_at_sql(
      "SELECT machine, date, sum(CASE WHEN litres IS NULL THEN 0 ELSE litres END) AS litres FROM h GROUP BY ALL")} x GROUP BY ALL),
p AS (
  SELECT mine_id, CAST(date_trunc('month', date) AS DATE) AS month, sum({_TONS}) AS total FROM production_logs GROUP BY ALL)
SELECT mine_id, month, litres, coalesce(total, 0) AS total_production, CASE WHEN total > 0 THEN litres / total END AS litres_per_ton
FROM b FULL JOIN p USING (mine_id, month)"""


def mine_rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mine's output on dry, light-rain and heavy-rain days, by the weather observed at its own site."""
    flat = source.weather_json_flatten(read(spark, data_dir, "site_weather_payloads"), ("site_id",))
    return mines.mine_rain_effect(read(spark, data_dir, "production_logs"), read(spark, data_dir, "mine_sites"),
                                  weather_latest_observation(flat, ("site_id",)))


MINE_RAIN_EFFECT_SQL = f"""
WITH o AS (
  SELECT site_id, date, precipitation_sum AS rain,
         row_number() OVER (PARTITION BY site_id, date ORDER BY f.fetched_at DESC, payload_id DESC) AS turn
  FROM ({WEATHER_JSON_FLATTEN_SQL.replace("weather_payloads", "site_weather_payloads")}) f
  JOIN (SELECT payload_id, site_id FROM site_weather_payloads) s USING (payload_id)
  WHERE date IS NOT NULL AND temperature_mean IS NOT NULL AND precipitation_sum IS NOT NULL)
SELECT p.mine_id,
       CASE WHEN rain > 10 THEN 'Heavy Rain' WHEN rain > 0 THEN 'Light Rain' WHEN rain IS NOT NULL THEN 'Clear' END AS weather_impact,
       count(*) AS days, avg(total_production) AS avg_production,
       avg(CAST(round(CAST(rain AS DECIMAL(38, 10)), 1) AS DOUBLE)) AS avg_rainfall
FROM ({MINE_DAILY_PRODUCTION_SQL}) p
LEFT JOIN mine_sites s ON s.mine_id = p.mine_id
LEFT JOIN o ON o.site_id = s.site_id AND o.date = p.date AND turn = 1
GROUP BY 1, 2"""


def production_by_mine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each mine produced while listed as active, in maintenance or closed."""
    return mines.production_by_mine_status(read(spark, data_dir, "production_logs"), read(spark, data_dir, "mine_versions"))


PRODUCTION_BY_MINE_STATUS_SQL = rf"""
SELECT mine_id, CASE WHEN status <> '' THEN upper(status[1]) || lower(status[2:]) END AS operational_status,
       count(*) AS days, sum(total_production) AS total_production, min(date) AS first_date, max(date) AS last_date
FROM (
  SELECT p.mine_id, p.date, p.total_production, regexp_replace(v.operational_status, '^\s+|\s+$', '', 'g') AS status,
         row_number() OVER (PARTITION BY p.mine_id, p.date ORDER BY v.recorded_at DESC NULLS LAST, v.version_id DESC) AS turn
  FROM ({MINE_DAILY_PRODUCTION_SQL}) p
  LEFT JOIN mine_versions v ON v.mine_id = p.mine_id AND v.recorded_at < p.date + INTERVAL 1 DAY) x
WHERE turn = 1 GROUP BY 1, 2"""
