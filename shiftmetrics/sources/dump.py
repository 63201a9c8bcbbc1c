"""Rows out of SQL dump text: one-row ``INSERT INTO <db>.<table> (...) VALUES (...)``.

The dump is landed as a table of lines. Statements are recognised and split
with regular expressions that respect single-quoted strings (a backslash
escapes the next character, commas inside quotes are text), values are mapped
to the listed column names in any order, and typed with ``try_`` casts. A
statement that cannot be parsed whole yields no row and goes to quarantine.
Everything runs as built-in expressions, line by line, in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One value: a single-quoted string with backslash escapes, or an unquoted word.
# Repeats are possessive: they never give text back, so long values need no deep recursion.
_QUOTED = r"'(?:[^'\\]++|\\.)*+'"
_VALUE = rf"(?:{_QUOTED}|[^,'\s()]+)"
# A values list that is exactly values separated by commas.
_VALUES_LIST = rf"^\s*{_VALUE}(?:\s*,\s*{_VALUE})*\s*$"
# The statement, with an optional ';' and an optional trailing '--' comment.
_STATEMENT = (r"(?i)^\s*INSERT\s+INTO\s+(\w+)\.(\w+)\s*\(([^)]*)\)\s*VALUES\s*"
              rf"\(((?:[^'()]++|{_QUOTED})*+)\)\s*;?\s*(?:--.*)?$")
# The start of an insert into a table, used to tell cut-off inserts from other lines.
_INSERT_PREFIX = r"(?i)^\s*INSERT\s+INTO\s+\w+\.(\w+)"

MINES_COLUMNS = {"mine_id": "bigint", "mine_code": "string", "mine_name": "string",
                 "location": "string", "operational_status": "string"}
PRODUCTION_COLUMNS = {"date": "date", "mine_id": "bigint", "shift": "string",
                      "tons_extracted": "double", "quality_grade": "double"}
TABLE_COLUMNS = {"mines": MINES_COLUMNS, "production_logs": PRODUCTION_COLUMNS}


def _clean_line(line: Column) -> Column:
    return F.regexp_replace(line, r"\r+$", "")


def _raw_value(token: Column) -> Column:
    """Unquote a token; NULL and nan (any case) unquoted give NULL."""
    quoted = token.startswith("'")
    inner = F.regexp_replace(F.substring(token, F.lit(2), F.length(token) - 2), r"\\(.)", "$1")
    is_null = F.lower(token).isin("null", "nan")
    return F.when(quoted, inner).when(is_null, F.lit(None).cast("string")).otherwise(token)


def _typed(raw: Column, kind: str) -> Column:
    if kind == "date":
        return F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(raw, "yyyy-MM-dd"))
    if kind == "bigint":
        return F.when(raw.rlike(r"^\s*[+-]?\d+\s*$"), raw.try_cast("bigint"))
    if kind == "double":
        return F.when(raw.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"),
                      raw.try_cast("double"))
    return raw


def typed_inserts(lines: DataFrame, table: str) -> DataFrame:
    """Every insert into ``table`` with its line, its typed values and whether it is ``ok``."""
    columns = TABLE_COLUMNS[table]
    line = _clean_line(F.col("line"))
    target = F.regexp_extract(line, _INSERT_PREFIX, 1)
    candidates = lines.where(target == table).select(
        "line_id", "file_name", "line_no", "line",
        F.regexp_extract(line, _STATEMENT, 2).alias("tbl"),
        F.regexp_extract(line, _STATEMENT, 3).alias("cols_text"),
        F.regexp_extract(line, _STATEMENT, 4).alias("vals_text"))
    names = F.transform(F.split(F.col("cols_text"), ","), lambda c: F.lower(F.trim(c)))
    tokens = F.regexp_extract_all(F.col("vals_text"), F.lit(_VALUE), 0)
    shaped = candidates.select(
        "*", names.alias("names"), tokens.alias("tokens"),
        ((F.col("tbl") == table) & F.col("vals_text").rlike(_VALUES_LIST)).alias("matched"))

    fields = []
    failures = []
    for name, kind in columns.items():
        pos = F.array_position(F.col("names"), name)
        raw = F.when(pos > 0, _raw_value(F.get(F.col("tokens"), (pos - 1).cast("int"))))
        value = _typed(raw, kind)
        fields.append(value.alias(name))
        failures.append(raw.isNotNull() & value.isNull())
    any_failure = F.lit(False)
    for f in failures:
        any_failure = any_failure | F.coalesce(f, F.lit(False))
    ok = (F.col("matched") & (F.size("names") == F.size("tokens"))
          & (F.size(F.array_distinct("names")) == F.size("names")) & ~any_failure)
    return shaped.select("line_id", "file_name", "line_no", "line", ok.alias("ok"), *fields)


def split_inserts(typed: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Good rows and rejects of ``typed_inserts``."""
    rows = typed.where("ok").select("line_id", *TABLE_COLUMNS[table])
    rejects = (typed.where(~F.col("ok"))
               .select("line_id", "file_name", "line_no", "line",
                       F.lit(table).alias("target_table")))
    return rows, rejects


def parse_inserts(lines: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split dump lines into typed rows of ``table`` and rejected inserts into it.

    Returns ``(rows, rejects)``: rows carry ``line_id`` and the table's
    columns; rejects carry the line with its file name and number.
    """
    return split_inserts(typed_inserts(lines, table), table)
