"""Dashboard, validation and history jobs over the stored daily KPI table.

The ``*_SQL`` constants state the same results as plain SQL over tables of the
same names; tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.columns import nan_to_null
from shiftmetrics.operators import quality
from shiftmetrics.operators.features import KPI_BASE, kpi_history
from shiftmetrics.plans.common import AS_OF, HISTORY_DAYS, TREND_END, TREND_START, read, \
    store_for
from shiftmetrics.sinks.store import TableStore
from shiftmetrics.sources.tables import schema_of
from shiftmetrics.sources.tables import KPI_COLUMNS

KPI_TABLE = "daily_production_metrics"


def _kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, KPI_TABLE)


def production_trend(spark: SparkSession, data_dir: str, month_start_date: str = TREND_START,
                     month_end_date: str = TREND_END) -> DataFrame:
    """Dashboard: stored daily totals between two dates inclusive, by date."""
    k = _kpis(spark, data_dir)
    return (k.where(F.col("date").between(F.lit(month_start_date).cast("date"),
                                          F.lit(month_end_date).cast("date")))
            .select("date", "total_production_daily").orderBy("date"))


PRODUCTION_TREND_SQL = f"""
SELECT date, total_production_daily FROM daily_production_metrics
WHERE date BETWEEN DATE '{TREND_START}' AND DATE '{TREND_END}' ORDER BY date"""


def rainfall_vs_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard: rain against production on producing days, ordered by rain."""
    k = _kpis(spark, data_dir)
    return (k.where(nan_to_null("total_production_daily") > 0)
            .select("rainfall_mm", "total_production_daily", "weather_impact")
            .orderBy(F.col("rainfall_mm").asc_nulls_last()))


RAINFALL_VS_PRODUCTION_SQL = """
SELECT rainfall_mm, total_production_daily, weather_impact FROM daily_production_metrics
WHERE total_production_daily > 0 AND NOT isnan(total_production_daily)
ORDER BY rainfall_mm NULLS LAST"""


def weather_impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producing days of the stored table per weather label: days, mean output, mean rain."""
    k = _kpis(spark, data_dir)
    return (k.where(nan_to_null("total_production_daily") > 0)
            .groupBy("weather_impact")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg("total_production_daily").alias("avg_production"),
                 F.avg(nan_to_null("rainfall_mm")).alias("avg_rainfall")))


WEATHER_IMPACT_SUMMARY_SQL = """
SELECT weather_impact, count(*) AS days, avg(total_production_daily) AS avg_production,
       avg(CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END) AS avg_rainfall
FROM daily_production_metrics
WHERE total_production_daily > 0 AND NOT isnan(total_production_daily)
GROUP BY weather_impact"""


def rain_production_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of rain and production over producing days with rain."""
    k = _kpis(spark, data_dir)
    rain, tons = nan_to_null("rainfall_mm"), F.col("total_production_daily")
    rows = k.where((nan_to_null("total_production_daily") > 0) & rain.isNotNull()).select(
        rain.alias("r"), tons.alias("t"))
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.covar_pop("r", "t").alias("c"),
                   F.stddev_pop("r").alias("sr"), F.stddev_pop("t").alias("st"))
    # Constant rain or production has no correlation.
    return agg.select("n", F.when(F.col("n") >= 2, F.try_divide("c", F.col("sr") * F.col("st")))
                      .alias("correlation"))


RAIN_PRODUCTION_CORRELATION_SQL = """
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(rainfall_mm) > 0
                 AND var_pop(total_production_daily) > 0
            THEN corr(rainfall_mm, total_production_daily) END AS correlation
FROM daily_production_metrics
WHERE total_production_daily > 0 AND NOT isnan(total_production_daily)
  AND rainfall_mm IS NOT NULL AND NOT isnan(rainfall_mm)"""


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four data-quality rules over the stored table: one counted message per failure."""
    return quality.validation_report(_kpis(spark, data_dir)).orderBy("rule")


# The four rules as SQL conditions; NaN counts as NULL, which passes rules 1, 2 and 4.
_RULES_SQL = {
    1: "total_production_daily < 0 AND NOT isnan(total_production_daily)",
    2: "(equipment_utilization < 0 OR equipment_utilization > 100)"
       " AND NOT isnan(equipment_utilization)",
    3: "(rainfall_mm IS NULL OR isnan(rainfall_mm))",
    4: "(average_quality_grade < 0 OR average_quality_grade > 10)"
       " AND NOT isnan(average_quality_grade)",
}

VALIDATION_REPORT_SQL = "SELECT rule, violations, message FROM (" + " UNION ALL ".join(
    f"SELECT {i} AS rule, count(*) AS violations, "
    f"replace('{msg}', '{{}}', CAST(count(*) AS VARCHAR)) AS message "
    f"FROM daily_production_metrics WHERE {_RULES_SQL[i]}"
    for i, msg in quality.RULE_MESSAGES) + ") r WHERE violations > 0 ORDER BY rule"


def _check(spark: SparkSession, data_dir: str, rule: int) -> DataFrame:
    return quality.check_rule(_kpis(spark, data_dir), rule).select(*KPI_COLUMNS)


def check_negative_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored KPI rows with negative daily production."""
    return _check(spark, data_dir, 1)


def check_utilization_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored KPI rows with utilization outside 0 to 100 %."""
    return _check(spark, data_dir, 2)


def check_missing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored KPI rows without rainfall."""
    return _check(spark, data_dir, 3)


def check_quality_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored KPI rows with a mean grade outside 0 to 10."""
    return _check(spark, data_dir, 4)


CHECK_NEGATIVE_PRODUCTION_SQL = f"SELECT * FROM daily_production_metrics WHERE {_RULES_SQL[1]}"
CHECK_UTILIZATION_RANGE_SQL = f"SELECT * FROM daily_production_metrics WHERE {_RULES_SQL[2]}"
CHECK_MISSING_WEATHER_SQL = f"SELECT * FROM daily_production_metrics WHERE {_RULES_SQL[3]}"
CHECK_QUALITY_RANGE_SQL = f"SELECT * FROM daily_production_metrics WHERE {_RULES_SQL[4]}"


def validation_log_entry(spark: SparkSession, data_dir: str,
                         store: TableStore | None = None) -> DataFrame:
    """The audit record of a failed validation of the stored table, also appended to the log.

    No row (and nothing appended) when the table is valid.
    """
    entry = quality.validation_log_entry(quality.validation_report(_kpis(spark, data_dir))).collect()
    entry = spark.createDataFrame(entry, schema_of("validation_log"))
    if not entry.isEmpty():
        store_for(spark, data_dir, "validation_log_entry", store).append("validation_log", entry)
    return entry


def latest_metrics(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The ``n`` newest stored KPI rows, returned oldest first (the scoring base)."""
    k = _kpis(spark, data_dir)
    order = [F.col("date").desc()] + [F.col(c).asc_nulls_first() for c in KPI_COLUMNS[1:]]
    newest = k.orderBy(*order).limit(n)
    return newest.orderBy(*([F.col("date").asc()] + order[1:])).select(*KPI_BASE)


LATEST_METRICS_SQL = f"""
SELECT {", ".join(KPI_BASE)} FROM (
  SELECT * FROM daily_production_metrics
  ORDER BY date DESC, {", ".join(c + " ASC NULLS FIRST" for c in KPI_COLUMNS[1:])} LIMIT 30) t
ORDER BY date"""


def next_forecast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label date of a next-day forecast: newest stored date plus one day."""
    return _kpis(spark, data_dir).agg(F.date_add(F.max("date"), 1).alias("forecast_date"))


NEXT_FORECAST_DATE_SQL = """
SELECT CAST(max(date) + INTERVAL 1 DAY AS DATE) AS forecast_date FROM daily_production_metrics"""


def history_sufficiency(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                        days_back: int = HISTORY_DAYS, minimum: int = 30) -> DataFrame:
    """Row-count gates: is the production table empty; is the KPI history long enough."""
    logs = read(spark, data_dir, "production_logs")
    history = kpi_history(_kpis(spark, data_dir), as_of, days_back)
    production_rows = logs.select(F.count(F.lit(1))).scalar()
    history_rows = history.select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        production_rows.alias("production_rows"),
        (production_rows == 0).alias("production_empty"),
        history_rows.alias("history_rows"),
        (history_rows >= minimum).alias("history_sufficient"))


HISTORY_SUFFICIENCY_SQL = f"""
SELECT p.n AS production_rows, p.n = 0 AS production_empty, h.n AS history_rows,
       h.n >= 30 AS history_sufficient
FROM (SELECT count(*) AS n FROM production_logs) p,
     (SELECT count(*) AS n FROM daily_production_metrics
      WHERE date BETWEEN DATE '{AS_OF}' - INTERVAL {HISTORY_DAYS} DAY AND DATE '{AS_OF}') h"""


def scan_metrics_history(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                         days_back: int = HISTORY_DAYS) -> DataFrame:
    """The KPI history used for training: six columns, as_of - days_back to as_of."""
    return kpi_history(_kpis(spark, data_dir), as_of, days_back).orderBy("date")


SCAN_METRICS_HISTORY_SQL = f"""
SELECT {", ".join(KPI_BASE)} FROM daily_production_metrics
WHERE date BETWEEN DATE '{AS_OF}' - INTERVAL {HISTORY_DAYS} DAY AND DATE '{AS_OF}'
ORDER BY date"""


def kpi_refresh_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed validations of KPI refreshes with the dates each refresh replaced.

    An entry whose refresh lists no date keeps one row without a date.
    """
    entries = read(spark, data_dir, "kpi_validation_log").where(F.col("refresh_id").isNotNull())
    dates = read(spark, data_dir, "kpi_refresh_dates").distinct()
    return entries.join(dates, "refresh_id", "left").select("log_id", "refresh_id", "logged_at", "message", "date")


KPI_REFRESH_AUDIT_TRAIL_SQL = """
SELECT log_id, l.refresh_id, logged_at, message, date
FROM kpi_validation_log l
LEFT JOIN (SELECT DISTINCT refresh_id, date FROM kpi_refresh_dates) d ON l.refresh_id = d.refresh_id
WHERE l.refresh_id IS NOT NULL"""
