"""Typed sensor readings out of landed CSV text.

CSV files are landed as a table of lines (file name, line number, text). Line
1 of a file is its header and fixes that file's field order, so every record
is joined to its own file's header (one row per file) and its fields are
picked by name. Parsing is built-in expressions only; records with the wrong
field count or an unparseable timestamp or number go to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics.functions.columns import strict_bool

SENSOR_FIELDS = ("timestamp", "equipment_id", "status", "fuel_consumption", "maintenance_alert")
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _strip_field(f: Column) -> Column:
    """Remove surrounding double quotes; an empty field is NULL."""
    unquoted = F.regexp_replace(f, r'^"(.*)"$', "$1")
    return F.when(unquoted != "", unquoted)


def _line_text(c: str = "line") -> Column:
    return F.regexp_replace(F.col(c), r"\r+$", "")


def typed_records(lines: DataFrame) -> DataFrame:
    """Every record with its line, its typed fields and the ``reason`` to reject it, if any."""
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name",
                       F.transform(F.split(_line_text(), ","),
                                   lambda h: F.lower(F.trim(F.regexp_replace(h, '"', ""))))
                       .alias("header")))
    records = (lines.where((F.col("line_no") > 1) & _line_text().rlike(r"\S"))
               .select("line_id", "file_name", "line_no", "line",
                       F.split(_line_text(), ",", -1).alias("fields")))
    joined = records.join(headers, "file_name", "left")

    raw = {}
    for name in SENSOR_FIELDS:
        pos = F.array_position(F.col("header"), name)
        raw[name] = F.when(pos > 0, _strip_field(F.get(F.col("fields"), (pos - 1).cast("int"))))
    ts_text = raw["timestamp"]
    ts = F.when(ts_text.rlike(_TIMESTAMP),
                F.regexp_replace(ts_text, "T", " ").try_cast("timestamp_ntz"))
    fuel_text = raw["fuel_consumption"]
    fuel_is_nan = F.coalesce(fuel_text == "NaN", F.lit(False))
    fuel = F.when(~fuel_is_nan & fuel_text.rlike(_NUMBER), fuel_text.try_cast("double"))

    has_header = F.coalesce(F.size("header") == len(SENSOR_FIELDS), F.lit(False))
    reason = (F.when(~has_header, F.lit("no_header"))
              .when(F.size("fields") != len(SENSOR_FIELDS), F.lit("field_count"))
              .when(ts.isNull(), F.lit("bad_timestamp"))
              .when(fuel_text.isNotNull() & ~fuel_is_nan & fuel.isNull(), F.lit("bad_number")))
    return joined.select(
        "line_id", "file_name", "line_no", "line", reason.alias("reason"),
        ts.alias("timestamp"), raw["equipment_id"].alias("equipment_id"),
        raw["status"].alias("status"), fuel.alias("fuel_consumption"),
        strict_bool(raw["maintenance_alert"]).alias("maintenance_alert"))


def split_records(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good readings and rejects of ``typed_records``."""
    readings = typed.where(F.col("reason").isNull()).select("line_id", *SENSOR_FIELDS)
    rejects = typed.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "line", "reason")
    return readings, rejects


def parse_sensor_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed CSV lines into typed readings and malformed records.

    Returns ``(readings, rejects)``. Readings carry ``line_id``; rejects keep
    the raw line with file name, line number and a reason.
    """
    return split_records(typed_records(lines))


def readings_for_table(readings: DataFrame) -> DataFrame:
    """Parsed readings in the stored table's shape (alert written back as text)."""
    alert = F.col("maintenance_alert")
    return readings.select(
        "timestamp", "equipment_id", "status", "fuel_consumption",
        F.when(alert, F.lit("True")).when(~alert, F.lit("False")).alias("maintenance_alert"))
