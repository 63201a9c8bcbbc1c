"""Jobs over equipment sensor readings.

The ``*_SQL`` constants state the same results as plain SQL over tables of the
same names; tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftmetrics.operators import equipment as eq
from shiftmetrics.operators.kpi import readings_in_range
from shiftmetrics.plans.common import RANGE_END, RANGE_START, read

# Readings with NaN fuel made NULL, and an exact 'active' flag.
_READINGS = """(SELECT "timestamp", CAST("timestamp" AS DATE) AS date, equipment_id, status,
        CASE WHEN isnan(fuel_consumption) THEN NULL ELSE fuel_consumption END AS fuel,
        CASE WHEN status = 'active' THEN 1 ELSE 0 END AS act, maintenance_alert
   FROM equipment_sensors)"""


def _sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "equipment_sensors")


def equipment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and calendar day: readings, utilization share, mean fuel."""
    return eq.equipment_daily(_sensors(spark, data_dir))


EQUIPMENT_DAILY_SQL = f"""
SELECT date, equipment_id, count(*) AS readings, avg(act) * 100.0 AS utilization,
       avg(fuel) AS avg_fuel
FROM {_READINGS} r WHERE equipment_id IS NOT NULL GROUP BY date, equipment_id"""


def fleet_daily_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day over all readings pooled."""
    return eq.fleet_daily_pooled(_sensors(spark, data_dir))


FLEET_DAILY_POOLED_SQL = f"""
SELECT date, count(*) AS readings, avg(act) * 100.0 AS utilization, avg(fuel) AS avg_fuel
FROM {_READINGS} r GROUP BY date"""


def fleet_daily_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day, the mean of per-machine figures."""
    return eq.fleet_daily_by_machine(eq.equipment_daily(_sensors(spark, data_dir)))


FLEET_DAILY_BY_MACHINE_SQL = f"""
SELECT date, count(*) AS machines, avg(utilization) AS utilization, avg(avg_fuel) AS avg_fuel
FROM ({EQUIPMENT_DAILY_SQL}) m GROUP BY date"""


def equipment_downtime_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's maximal runs of consecutive non-active readings."""
    return eq.equipment_downtime_intervals(_sensors(spark, data_dir))


EQUIPMENT_DOWNTIME_INTERVALS_SQL = """
SELECT equipment_id, min("timestamp") AS start_ts, max("timestamp") AS end_ts,
       count(*) AS readings
FROM (SELECT equipment_id, "timestamp", act,
             sum(act) OVER (PARTITION BY equipment_id ORDER BY "timestamp", status NULLS FIRST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_key
      FROM (SELECT equipment_id, "timestamp", status,
                   CASE WHEN status = 'active' THEN 1 ELSE 0 END AS act
            FROM equipment_sensors WHERE equipment_id IS NOT NULL) s) k
WHERE act = 0
GROUP BY equipment_id, run_key"""


def maintenance_alerts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day: alerts raised, machines alerted, unreadable alert texts."""
    return eq.maintenance_alerts_daily(_sensors(spark, data_dir))


MAINTENANCE_ALERTS_DAILY_SQL = f"""
SELECT date, count(*) AS readings,
       count(*) FILTER (WHERE maintenance_alert = 'True') AS alerts,
       count(DISTINCT equipment_id) FILTER (WHERE maintenance_alert = 'True')
           AS machines_alerted,
       count(*) FILTER (WHERE maintenance_alert IS NULL
                        OR maintenance_alert NOT IN ('True', 'False')) AS unreadable_alerts
FROM {_READINGS} r GROUP BY date"""


def equipment_utilization_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and calendar month: readings, utilization, mean fuel, active days."""
    return eq.equipment_utilization_monthly(_sensors(spark, data_dir))


EQUIPMENT_UTILIZATION_MONTHLY_SQL = f"""
SELECT date_trunc('month', date)::DATE AS month, equipment_id, count(*) AS readings,
       avg(act) * 100.0 AS utilization, avg(fuel) AS avg_fuel,
       count(DISTINCT date) AS active_days
FROM {_READINGS} r WHERE equipment_id IS NOT NULL GROUP BY 1, 2"""


def sensor_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines sending at least 1 % of all readings."""
    return eq.sensor_heavy_hitters(_sensors(spark, data_dir))


SENSOR_HEAVY_HITTERS_SQL = """
SELECT equipment_id, count(*) AS readings,
       count(*) / (SELECT count(*) FROM equipment_sensors) AS share
FROM equipment_sensors WHERE equipment_id IS NOT NULL GROUP BY equipment_id
HAVING count(*) / (SELECT count(*) FROM equipment_sensors) >= 0.01"""


def duplicate_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole readings sent more than once, with their copy count."""
    return eq.duplicate_sensor_readings(_sensors(spark, data_dir))


DUPLICATE_SENSOR_READINGS_SQL = """
SELECT "timestamp", equipment_id, status, fuel_consumption, maintenance_alert,
       count(*) AS copies
FROM equipment_sensors GROUP BY ALL HAVING count(*) >= 2"""


def sensor_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine ids spelled several ways (case or surrounding white space)."""
    return eq.sensor_id_variants(_sensors(spark, data_dir))


SENSOR_ID_VARIANTS_SQL = """
SELECT upper(trim(equipment_id)) AS canonical_id, count(DISTINCT equipment_id) AS variants,
       count(*) AS readings
FROM equipment_sensors WHERE equipment_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT equipment_id) > 1"""


def fleet_status_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day, readings per status text as sent."""
    return eq.fleet_status_mix_daily(_sensors(spark, data_dir))


FLEET_STATUS_MIX_DAILY_SQL = f"""
SELECT date, status, count(*) AS readings FROM {_READINGS} r GROUP BY date, status"""


def machine_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine: first and last reading, reading count, days reporting."""
    return eq.machine_activity_span(_sensors(spark, data_dir))


MACHINE_ACTIVITY_SPAN_SQL = f"""
SELECT equipment_id, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) AS readings, count(DISTINCT date) AS reporting_days
FROM {_READINGS} r WHERE equipment_id IS NOT NULL GROUP BY equipment_id"""


def approx_fuel_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily fuel median, 90th and 99th percentile per reading."""
    return eq.approx_fuel_quantiles_daily(_sensors(spark, data_dir))


def approx_distinct_equipment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct machines per day with the exact reading count."""
    return eq.approx_distinct_equipment_daily(_sensors(spark, data_dir))


def normalize_sensor_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings with strict boolean alerts and NaN fuel made NULL."""
    return eq.normalize_sensor_types(_sensors(spark, data_dir))


NORMALIZE_SENSOR_TYPES_SQL = """
SELECT "timestamp", equipment_id, status,
       CASE WHEN isnan(fuel_consumption) THEN NULL ELSE fuel_consumption END AS fuel_consumption,
       CASE maintenance_alert WHEN 'True' THEN true WHEN 'False' THEN false END
           AS maintenance_alert
FROM equipment_sensors"""


def scan_sensors_range(spark: SparkSession, data_dir: str, start: str = RANGE_START,
                       end: str = RANGE_END) -> DataFrame:
    """Readings whose calendar day is in [start, end], ordered by time and machine."""
    return readings_in_range(_sensors(spark, data_dir), start, end).orderBy(
        "timestamp", "equipment_id")


SCAN_SENSORS_RANGE_SQL = f"""
SELECT * FROM equipment_sensors
WHERE CAST("timestamp" AS DATE) BETWEEN DATE '{RANGE_START}' AND DATE '{RANGE_END}'
ORDER BY "timestamp", equipment_id"""


def fuel_reading_faults_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day: readings with missing, NaN, negative or sentinel fuel."""
    return eq.fuel_reading_faults_daily(_sensors(spark, data_dir))


FUEL_READING_FAULTS_DAILY_SQL = """
SELECT CAST("timestamp" AS DATE) AS date, count(*) AS readings,
       count(*) FILTER (WHERE fuel_consumption IS NULL) AS null_fuel,
       count(*) FILTER (WHERE isnan(fuel_consumption)) AS nan_fuel,
       count(*) FILTER (WHERE NOT isnan(fuel_consumption) AND fuel_consumption < 0)
           AS negative_fuel,
       count(*) FILTER (WHERE fuel_consumption = 9999.0) AS sentinel_fuel
FROM equipment_sensors GROUP BY 1"""


def maintenance_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long machines waited for maintenance after an alert, and which alerts are still open."""
    return eq.maintenance_response_times(_sensors(spark, data_dir))


MAINTENANCE_RESPONSE_TIMES_SQL = r"""
WITH r AS (
  SELECT upper(regexp_replace(equipment_id, '^\s+|\s+$', '', 'g')) AS equipment_id, "timestamp" AS seen_at, maintenance_alert,
         coalesce(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'maintenance', false) AS maintained
  FROM equipment_sensors WHERE equipment_id IS NOT NULL),
a AS (SELECT DISTINCT equipment_id, seen_at FROM r WHERE NOT maintained AND maintenance_alert = 'True'),
m AS (SELECT DISTINCT equipment_id, seen_at FROM r WHERE maintained)
SELECT a.equipment_id, m.seen_at AS answered_at, min(a.seen_at) AS first_alert, count(*) AS alerts,
       date_diff('microsecond', min(a.seen_at), m.seen_at) / 3.6e9 AS hours_waited
FROM a ASOF LEFT JOIN m ON a.equipment_id = m.equipment_id AND a.seen_at <= m.seen_at
GROUP BY a.equipment_id, m.seen_at"""
