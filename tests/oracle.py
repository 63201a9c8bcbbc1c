"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("mines", "production_logs", "equipment_sensors", "weather_payloads",
          "insert_dump_lines", "sensor_csv_lines", "daily_production_metrics",
          "mine_versions", "equipment_assignments", "mine_sites", "site_weather_payloads",
          "kpi_refresh_dates", "kpi_validation_log")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return ("f", float(v))
    return ("v", v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v)[0]), str(_norm(v)[-1]))
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" and nb[0] == "f":
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_)
    if (na[0] == "f" and isinstance(b, int)) or (nb[0] == "f" and isinstance(a, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return na == nb


def _round_key(row):
    out = []
    for v in row:
        n = _norm(v) if v is not None else None
        if n is None:
            out.append((0, ""))
        elif n[0] == "f":
            out.append((1, f"{round(n[1], 4):.4f}"))
        else:
            out.append((1, str(n[-1])))
    return tuple(out)


def assert_same_rows(spark_rows, spark_cols, duck_rows, duck_cols, ordered: bool = False):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    if not ordered:
        a = sorted(a, key=_round_key)
        b = sorted(b, key=_round_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for j, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v), f"row {i} column {spark_cols[j]}: spark={u!r} duckdb={v!r}\n{x}\n{y}"


def check_against_sql(df, sql: str, folder: str, ordered: bool = False):
    rows = df.collect()
    cols, duck = duckdb_rows(sql, folder)
    assert_same_rows(rows, df.columns, duck, cols, ordered=ordered)
    return len(rows)
