"""The tables of a store as named views in the session's catalog.

A view lists the files that make up its table at the moment. It remembers the store it
belongs to; jobs that change a published table let its view follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.sinks.store import TableStore
from shiftmetrics.sources.tables import schema_of

DATABASE_CONF = "spark.shiftmetrics.database"
DEFAULT_DATABASE = "minedb"
TABLES = ("mines", "production_logs", "equipment_sensors", "weather_data", "daily_production_metrics")
_STORE = "shiftmetrics.store"

# Columns that dashboards get in another form than stored.
_TYPED = {
    ("equipment_sensors", "fuel_consumption"): "CASE WHEN NOT isnan(fuel_consumption) THEN fuel_consumption END",
    ("equipment_sensors", "maintenance_alert"): "CASE maintenance_alert WHEN 'True' THEN true WHEN 'False' THEN false END",
}


def _database(spark: SparkSession, name: str | None) -> str:
    return name or spark.conf.get(DATABASE_CONF, DEFAULT_DATABASE)


def _put(st: TableStore, database: str, name: str) -> None:
    fields = schema_of(name).fields
    columns = ", ".join(f"{_TYPED.get((name, f.name), f'CAST(`{f.name}` AS {f.dataType.simpleString()})')} AS `{f.name}`" for f in fields)
    files = [f"SELECT {columns} FROM parquet.`{path}`" for path in st.parts(name).values()]
    if not files:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
        files = [f"SELECT {columns} FROM (SELECT {nothing}) WHERE false"]
    st.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` TBLPROPERTIES ('{_STORE}' = '{st.root}') AS " + " UNION ALL ".join(files))


def publish(st: TableStore, database: str | None = None) -> str:
    """Create the database if absent, and a view of every table of the store in it; returns the database."""
    database = _database(st.spark, database)
    st.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{st.root}/_database'")
    for name in TABLES:
        _put(st, database, name)
    return database


def follow(st: TableStore, *names: str) -> None:
    """Let published views of this store answer with the present content of their tables."""
    database = _database(st.spark, None)
    for name in names:
        if st.spark.catalog.tableExists(f"`{database}`.`{name}`"):
            known = {r.key: r.value for r in st.spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}`").collect()}
            if known.get(_STORE) == st.root:
                _put(st, database, name)


def profile(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of the published tables: place, type, rows of the table and non-null values."""
    out = None
    for name in TABLES:
        table = spark.table(f"`{database}`.`{name}`")
        counts = table.agg(F.count("*").alias("n"), F.array(*[F.count(F.col(c)) for c in table.columns]).alias("filled"))
        described = F.array(*[F.struct(F.lit(c).alias("name"), F.lit(kind).alias("kind")) for c, kind in table.dtypes])
        rows = counts.select("n", "filled", F.posexplode(described).alias("at", "column")).select(
            F.lit(name).alias("table_name"), F.col("column.name").alias("column_name"), (F.col("at") + 1).alias("position"),
            F.col("column.kind").alias("data_type"), F.col("n").alias("table_rows"), F.get("filled", "at").alias("filled_values"))
        out = rows if out is None else out.unionByName(rows)
    return out
