"""Typed readers for the stored and landed tables.

Every table is read with its declared schema, so a scan never infers types and
projections prune columns at the Parquet reader. A table lives either in a
folder ``<root>/<name>`` or a file ``<root>/<name>.parquet``; both layouts are
accepted so the same readers serve landed extracts and the job store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas of the tables the jobs read and write.
SCHEMAS: dict[str, str] = {
    "mines": "mine_id BIGINT, mine_code STRING, mine_name STRING, location STRING, "
             "operational_status STRING",
    "production_logs": "date DATE, mine_id BIGINT, shift STRING, tons_extracted DOUBLE, "
                       "quality_grade DOUBLE",
    # maintenance_alert is kept as the text the feed sent; typing is explicit.
    "equipment_sensors": "timestamp TIMESTAMP_NTZ, equipment_id STRING, status STRING, "
                         "fuel_consumption DOUBLE, maintenance_alert STRING",
    "weather_payloads": "payload_id BIGINT, fetched_at TIMESTAMP_NTZ, request_date DATE, "
                        "body STRING",
    "insert_dump_lines": "line_id BIGINT, file_name STRING, line_no INT, line STRING",
    "sensor_csv_lines": "line_id BIGINT, file_name STRING, line_no INT, line STRING",
    "daily_production_metrics": "date DATE, total_production_daily DOUBLE, "
                                "average_quality_grade DOUBLE, equipment_utilization DOUBLE, "
                                "fuel_efficiency DOUBLE, rainfall_mm DOUBLE, "
                                "weather_impact STRING",
    "weather_data": "date DATE, temperature_mean DOUBLE, precipitation_sum DOUBLE",
    # A computed KPI batch staged before it is validated and merged.
    "kpi_refresh_batch": "date DATE, total_production_daily DOUBLE, "
                         "average_quality_grade DOUBLE, equipment_utilization DOUBLE, "
                         "fuel_efficiency DOUBLE, rainfall_mm DOUBLE, weather_impact STRING",
    "mine_versions": "version_id BIGINT, mine_id BIGINT, mine_code STRING, mine_name STRING, "
                     "location STRING, operational_status STRING, recorded_at TIMESTAMP_NTZ",
    "equipment_assignments": "assignment_id BIGINT, equipment_id STRING, mine_id BIGINT, valid_from DATE",
    "mine_sites": "mine_id BIGINT, site_id BIGINT",
    "site_weather_payloads": "payload_id BIGINT, site_id BIGINT, fetched_at TIMESTAMP_NTZ, request_date DATE, "
                             "body STRING",
    "kpi_refresh_dates": "refresh_id BIGINT, date DATE",
    "kpi_validation_log": "log_id BIGINT, refresh_id BIGINT, logged_at TIMESTAMP_NTZ, message STRING",
    # Quarantine and audit tables written by the jobs.
    "production_quarantine": "date DATE, mine_id BIGINT, shift STRING, tons_extracted DOUBLE, "
                             "quality_grade DOUBLE, reason STRING",
    "dump_quarantine": "line_id BIGINT, file_name STRING, line_no INT, line STRING, "
                       "target_table STRING",
    "sensor_csv_quarantine": "line_id BIGINT, file_name STRING, line_no INT, line STRING, "
                             "reason STRING",
    "weather_payload_quarantine": "payload_id BIGINT, fetched_at TIMESTAMP_NTZ, "
                                  "request_date DATE, reason STRING",
    # Sums per date of each part of a table, from which the KPIs follow without the rows themselves.
    "production_day_sums": "part STRING, date DATE, tons DOUBLE, grade_sum DOUBLE, grade_n BIGINT, shifts BIGINT",
    "reading_day_sums": "part STRING, date DATE, readings BIGINT, active_readings BIGINT, fuel_sum DOUBLE, "
                        "fuel_n BIGINT",
    # What the streams keep current, and what they need to go on: sums of each batch until they
    # are merged, and the readings that machines' current states depend on.
    "fleet_daily": "date DATE, readings BIGINT, utilization DOUBLE, avg_fuel DOUBLE",
    "fleet_daily_sums": "date DATE, readings BIGINT, active_readings BIGINT, fuel_sum DOUBLE, fuel_n BIGINT",
    "equipment_hourly": "equipment_id STRING, window_start TIMESTAMP_NTZ, readings BIGINT, active_readings BIGINT, "
                        "avg_fuel DOUBLE",
    "equipment_hourly_sums": "equipment_id STRING, window_start TIMESTAMP_NTZ, readings BIGINT, active_readings BIGINT, "
                             "fuel_sum DOUBLE, fuel_n BIGINT",
    "production_daily": "date DATE, total_production_daily DOUBLE, average_quality_grade DOUBLE, shifts_count BIGINT",
    "production_daily_sums": "date DATE, tons DOUBLE, grade_sum DOUBLE, grade_n BIGINT, shifts BIGINT",
    "machine_states": "equipment_id STRING, status STRING, status_since TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, "
                      "mine_id BIGINT",
    "machine_latest_runs": "equipment_id STRING, status STRING, timestamp TIMESTAMP_NTZ",
    # Which landed files each load of a table holds.
    "loaded_files": "target STRING, load_id STRING, file_name STRING",
    # What the last forecast run reported.
    "forecast_metrics": "n_train BIGINT, n_test BIGINT, mae DOUBLE, rmse DOUBLE, r2 DOUBLE",
    "forecast_importances": "feature STRING, importance DOUBLE, rank INT",
    "validation_log": "logged_at TIMESTAMP_NTZ, rules_failed INT, message STRING",
}

KPI_COLUMNS = ["date", "total_production_daily", "average_quality_grade",
               "equipment_utilization", "fuel_efficiency", "rainfall_mm", "weather_impact"]


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of ``name`` under ``root``: folder form first, then ``.parquet``."""
    root = root.rstrip("/")
    folder = f"{root}/{name}"
    if _fs_exists(spark, folder):
        return folder
    return f"{root}/{name}.parquet"


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    return _fs_exists(spark, table_path(spark, root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(spark, root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schema_of(name))
