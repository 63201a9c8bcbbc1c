"""Ingest jobs: rows from landed SQL dumps and sensor CSV files, and first-time seeding.

Parsed rows are appended to their tables and unparseable lines to quarantine
tables. Each load is all or nothing, and ``loaded_files`` names the landed files
it holds, so files already loaded are skipped and new ones are added to them.
"""

from __future__ import annotations

import hashlib
import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.plans.common import read, store_for
from shiftmetrics.session import new_run_dir
from shiftmetrics.sinks.store import TableStore
from shiftmetrics.sources import dump
from shiftmetrics.sources.dump import split_inserts, typed_inserts
from shiftmetrics.sources.sensor_csv import readings_for_table, split_records, typed_records
from shiftmetrics.sources.tables import has_table


def load_new_files(st: TableStore, lines: DataFrame, target: str, typed: Callable, split: Callable, quarantine: str,
                   shaped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Parse the files of ``lines`` that ``target`` does not hold yet, append and return their rows.

    Text is parsed once, by ``typed``, and written; ``split`` reads good rows and rejects from that.
    The files are noted before the rows are written; a note counts only once its
    load is complete, so a stopped run is made up for by the next one.
    """
    loads = st.loads(target)
    held = (st.read("loaded_files").where((F.col("target") == target) & F.col("load_id").isin(loads))
            .select("file_name").distinct())
    if loads:
        lines = lines.join(held, "file_name", "left_anti").select(*lines.columns)
    files = lines.select("file_name").distinct()
    found = files.agg(F.count("*"), F.sum(F.xxhash64("file_name").cast("decimal(38,0)"))).first()
    parsed = typed(lines)
    if found[0]:
        path = new_run_dir(st.spark, f"parsed-{target}")
        parsed.write.parquet(path)
        parsed = st.spark.read.schema(parsed.schema).parquet(path)
    rows, rejects = split(parsed)
    if found[0]:
        load_id = f"files-{found[0]}-{hashlib.md5(str(found[1]).encode()).hexdigest()[:12]}"
        st.append("loaded_files", files.select(F.lit(target).alias("target"), F.lit(load_id).alias("load_id"), "file_name"),
                  load_id=f"{target}-{load_id}")
        st.append(quarantine, rejects, load_id=f"{target}-{load_id}")
        st.append(target, shaped(rows), load_id=load_id)
    return rows


def load_dump(st: TableStore, lines: DataFrame, table: str) -> DataFrame:
    return load_new_files(st, lines, table, lambda x: typed_inserts(x, table), lambda x: split_inserts(x, table),
                          "dump_quarantine", _without_line)


def load_readings(st: TableStore, lines: DataFrame) -> DataFrame:
    return load_new_files(st, lines, "equipment_sensors", typed_records, split_records, "sensor_csv_quarantine", _by_time)


def _without_line(rows: DataFrame) -> DataFrame:
    return rows.drop("line_id")


def _by_time(readings: DataFrame) -> DataFrame:
    """Stored readings in time order, so that scans of a date range skip most of them."""
    return readings_for_table(readings).sort("timestamp")


def _dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "insert_dump_lines")


def ingest_dump_production(spark: SparkSession, data_dir: str,
                           store: TableStore | None = None) -> DataFrame:
    """Typed production rows parsed from dump text, with their line ids.

    The rows are appended to ``production_logs`` and unparseable production
    inserts to ``dump_quarantine``.
    """
    st = store_for(spark, data_dir, "ingest_dump_production", store)
    return load_dump(st, _dump_lines(spark, data_dir), "production_logs")


def _sql_text(pattern: str) -> str:
    return pattern.replace("'", "''")


# Shapes of a dump statement for the SQL statements, which know no possessive repeats.
_SQL_VALUE = r"(?:'(?:[^'\\]|\\.)*'|[^,'\s()]+)"
_SQL_VALUES = rf"^\s*{_SQL_VALUE}(\s*,\s*{_SQL_VALUE})*\s*$"
_SQL_INSERT = r"(?i)^\s*insert\s+into\s+\w+\.(\w+)"
_SQL_STATEMENT = (r"(?i)^\s*insert\s+into\s+(\w+)\.(\w+)\s*\(([^)]*)\)\s*values\s*"
                  r"\(((?:[^'()]|'(?:[^'\\]|\\.)*')*)\)\s*;?\s*(?:--.*)?$")

# Number and integer shapes accepted in dump values, as in the parser.
_SQL_CHECKS = {
    "date": (r"^\d{4}-\d{2}-\d{2}$", "DATE"),
    "bigint": (r"^\s*[+-]?\d+\s*$", "BIGINT"),
    "double": (r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$", "DOUBLE"),
}


def _dump_sql(table: str) -> str:
    """The rows of one-row inserts into ``table`` as SQL over ``insert_dump_lines``."""
    columns = dump.TABLE_COLUMNS[table]
    stmt, prefix = _sql_text(_SQL_STATEMENT), _sql_text(_SQL_INSERT)

    def raw(n: str) -> str:
        tok = f"tokens[list_position(names, '{n}')]"
        unescape = r"regexp_replace(" + tok + r"[2:-2], '\\(.)', '\1', 'g')"
        return (f"CASE WHEN list_position(names, '{n}') IS NULL THEN NULL "
                f"WHEN {tok}[1] = '''' THEN {unescape} "
                f"WHEN lower({tok}) IN ('null', 'nan') THEN NULL ELSE {tok} END AS raw_{n}")

    def typed(n: str, kind: str) -> str:
        if kind == "string":
            return f"raw_{n} AS {n}"
        pattern, sql_type = _SQL_CHECKS[kind]
        return (f"CASE WHEN regexp_matches(raw_{n}, '{pattern}') "
                f"THEN TRY_CAST(trim(raw_{n}) AS {sql_type}) END AS {n}")

    fails = " OR ".join(f"(raw_{n} IS NOT NULL AND {n} IS NULL)" for n in columns)
    return f"""
WITH l AS (SELECT line_id, regexp_replace(line, '\\r+$', '') AS t FROM insert_dump_lines),
c AS (SELECT line_id, regexp_extract(t, '{stmt}', 2) AS tbl,
             regexp_extract(t, '{stmt}', 3) AS cols_text,
             regexp_extract(t, '{stmt}', 4) AS vals_text
      FROM l WHERE regexp_extract(t, '{prefix}', 1) = '{table}'),
s AS (SELECT line_id,
             list_transform(string_split(cols_text, ','), lambda x: lower(trim(x))) AS names,
             regexp_extract_all(vals_text, '{_sql_text(_SQL_VALUE)}', 0) AS tokens
      FROM c WHERE tbl = '{table}'
        AND regexp_matches(vals_text, '{_sql_text(_SQL_VALUES)}')),
r AS (SELECT line_id, {", ".join(raw(n) for n in columns)} FROM s
      WHERE len(names) = len(tokens) AND len(list_distinct(names)) = len(names)),
t AS (SELECT *, {", ".join(typed(n, k) for n, k in columns.items())} FROM r)
SELECT line_id, {", ".join(columns)} FROM t WHERE NOT ({fails})"""


INGEST_DUMP_PRODUCTION_SQL = _dump_sql("production_logs")


def ingest_dump_mines(spark: SparkSession, data_dir: str,
                      store: TableStore | None = None) -> DataFrame:
    """Typed mine rows parsed from dump text, replayed mines kept as further rows.

    The rows are appended to ``mines`` and unparseable mine inserts to
    ``dump_quarantine``.
    """
    st = store_for(spark, data_dir, "ingest_dump_mines", store)
    return load_dump(st, _dump_lines(spark, data_dir), "mines")


INGEST_DUMP_MINES_SQL = _dump_sql("mines")


def ingest_sensor_csv(spark: SparkSession, data_dir: str,
                      store: TableStore | None = None) -> DataFrame:
    """Typed readings parsed from landed CSV text, with their line ids.

    Readings are appended to ``equipment_sensors`` and malformed records to
    ``sensor_csv_quarantine``.
    """
    st = store_for(spark, data_dir, "ingest_sensor_csv", store)
    return load_readings(st, read(spark, data_dir, "sensor_csv_lines"))


def _csv_field(name: str) -> str:
    pos = f"list_position(header, '{name}')"
    return (f"CASE WHEN {pos} IS NULL THEN NULL ELSE "
            f"nullif(regexp_replace(fields[{pos}], '^\"(.*)\"$', '\\1'), '') END")


INGEST_SENSOR_CSV_SQL = f"""
WITH l AS (SELECT line_id, file_name, line_no, regexp_replace(line, '\\r+$', '') AS t
           FROM sensor_csv_lines),
h AS (SELECT file_name,
             list_transform(string_split(t, ','),
                            lambda x: lower(trim(replace(x, '"', '')))) AS header
      FROM l WHERE line_no = 1),
r AS (SELECT l.line_id, string_split(l.t, ',') AS fields, h.header
      FROM l LEFT JOIN h ON l.file_name = h.file_name
      WHERE l.line_no > 1 AND trim(l.t) <> ''),
v AS (SELECT line_id, {_csv_field("timestamp")} AS ts_text,
             {_csv_field("equipment_id")} AS equipment_id, {_csv_field("status")} AS status,
             {_csv_field("fuel_consumption")} AS fuel_text,
             {_csv_field("maintenance_alert")} AS alert_text
      FROM r WHERE len(header) = 5 AND len(fields) = 5),
t AS (SELECT *,
             CASE WHEN regexp_matches(ts_text, '{_sql_text(
                 r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$")}')
                  THEN TRY_CAST(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS ts,
             CASE WHEN fuel_text <> 'NaN'
                       AND regexp_matches(fuel_text, '{_SQL_CHECKS["double"][0]}')
                  THEN TRY_CAST(trim(fuel_text) AS DOUBLE) END AS fuel
      FROM v)
SELECT line_id, ts AS "timestamp", equipment_id, status, fuel AS fuel_consumption,
       CASE alert_text WHEN 'True' THEN true WHEN 'False' THEN false END AS maintenance_alert
FROM t
WHERE ts IS NOT NULL AND NOT (fuel_text IS NOT NULL AND fuel_text <> 'NaN' AND fuel IS NULL)"""


SEED_TABLES = ("mines", "production_logs", "equipment_sensors")


def seed_if_empty(spark: SparkSession, data_dir: str,
                  store: TableStore | None = None) -> DataFrame:
    """Load each of mines, production logs and readings only if that table is empty.

    Missing tables are created first. Each table is judged on its own, so
    loaded production does not block the sensors. Without landed sensor files the
    readings stay empty. Returns one row per table: rows before, loaded and after.
    """
    st = store_for(spark, data_dir, "seed_if_empty", store)
    for name in SEED_TABLES:
        st.create_if_missing(name)
    def load(name: str) -> None:
        if name != "equipment_sensors":
            load_dump(st, _dump_lines(spark, data_dir), name)
        elif has_table(spark, data_dir, "sensor_csv_lines"):
            load_readings(st, read(spark, data_dir, "sensor_csv_lines"))
        else:
            warnings.warn("no sensor_csv_lines landed; equipment_sensors stays empty", stacklevel=2)

    report = []
    for name in SEED_TABLES:
        before = st.read(name).count()
        loaded = 0
        if before == 0:
            load(name)
            loaded = st.read(name).count()
        report.append((name, before, loaded, before + loaded))
    return spark.createDataFrame(
        report, "table_name string, rows_before bigint, rows_loaded bigint, rows_after bigint")

