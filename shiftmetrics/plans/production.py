"""Jobs over shift production logs and the mine dimension.

Each job reads the landed tables under ``data_dir``. The ``*_SQL`` constants
state the same results as plain SQL over tables of the same names; tests run
them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.operators import production as prod
from shiftmetrics.plans.common import RANGE_END, RANGE_START, read, source_id, store_for
from shiftmetrics.sinks.store import TableStore

# Positive rows: tonnage above 0 (NULL and NaN never), grade NaN made NULL.
_POSITIVE = """(SELECT date, mine_id, shift, tons_extracted,
        CASE WHEN isnan(quality_grade) THEN NULL ELSE quality_grade END AS quality_grade
   FROM production_logs WHERE tons_extracted > 0 AND NOT isnan(tons_extracted))"""


def daily_production_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date over positive shift rows: tonnage, mean grade, shift count (rebuild basis)."""
    return prod.daily_production_positive(read(spark, data_dir, "production_logs"))


DAILY_PRODUCTION_POSITIVE_SQL = f"""
SELECT date, sum(tons_extracted) AS total_production_daily,
       avg(quality_grade) AS average_quality_grade, count(*) AS shifts_count
FROM {_POSITIVE} p GROUP BY date"""


def daily_production_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date over all rows with bad tonnage counted as 0 (date-range refresh basis)."""
    return prod.daily_production_clamped(read(spark, data_dir, "production_logs"))


DAILY_PRODUCTION_CLAMPED_SQL = """
SELECT date,
       sum(CASE WHEN tons_extracted > 0 AND NOT isnan(tons_extracted) THEN tons_extracted
                ELSE 0 END) AS total_production_daily,
       avg(CASE WHEN isnan(quality_grade) THEN NULL ELSE quality_grade END)
           AS average_quality_grade,
       count(*) AS log_rows
FROM production_logs GROUP BY date"""


def mine_daily_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (mine, date) over positive rows, including mine ids the dimension lacks."""
    return prod.mine_daily_production(read(spark, data_dir, "production_logs"))


MINE_DAILY_PRODUCTION_SQL = f"""
SELECT mine_id, date, sum(tons_extracted) AS total_production,
       avg(quality_grade) AS average_quality_grade, count(*) AS shifts
FROM {_POSITIVE} p GROUP BY mine_id, date"""


def monthly_production_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: positive tonnage, mean grade, rows, mines and producing days."""
    return prod.monthly_production_summary(read(spark, data_dir, "production_logs"))


MONTHLY_PRODUCTION_SUMMARY_SQL = f"""
SELECT date_trunc('month', date)::DATE AS month, sum(tons_extracted) AS total_production,
       avg(quality_grade) AS average_quality_grade, count(*) AS log_rows,
       count(DISTINCT mine_id) AS mines_reporting, count(DISTINCT date) AS production_days
FROM {_POSITIVE} p GROUP BY 1"""


def shift_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day against night shifts per mine, shift text as stored."""
    return prod.shift_comparison(read(spark, data_dir, "production_logs"))


SHIFT_COMPARISON_SQL = f"""
SELECT mine_id, shift, count(*) AS log_rows, sum(tons_extracted) AS total_production,
       sum(tons_extracted) / count(*) AS avg_tons, avg(quality_grade) AS average_quality_grade
FROM {_POSITIVE} p GROUP BY mine_id, shift"""


def mine_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mines ranked inside each month by positive tonnage; equal totals share a rank."""
    return prod.mine_rank_by_month(read(spark, data_dir, "production_logs"))


MINE_RANK_BY_MONTH_SQL = f"""
SELECT month, mine_id, total_production,
       CAST(rank() OVER (PARTITION BY month ORDER BY total_production DESC) AS INTEGER)
           AS production_rank
FROM (SELECT date_trunc('month', date)::DATE AS month, mine_id,
             sum(tons_extracted) AS total_production
      FROM {_POSITIVE} p GROUP BY 1, 2) t"""


def month_to_date_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily positive production with its running month-to-date total."""
    daily = prod.daily_production_positive(read(spark, data_dir, "production_logs"))
    return prod.month_to_date_production(daily)


MONTH_TO_DATE_PRODUCTION_SQL = f"""
SELECT date, total_production_daily,
       sum(total_production_daily) OVER (PARTITION BY date_trunc('month', date)
                                         ORDER BY date) AS month_to_date
FROM ({DAILY_PRODUCTION_POSITIVE_SQL}) d"""


def rolling_30_day_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily positive production with the total of the trailing 30 calendar days."""
    daily = prod.daily_production_positive(read(spark, data_dir, "production_logs"))
    return prod.rolling_calendar_total(daily, 30)


ROLLING_30_DAY_PRODUCTION_SQL = f"""
SELECT date, total_production_daily,
       sum(total_production_daily) OVER w AS rolling_30_day_total,
       count(*) OVER w AS producing_days
FROM ({DAILY_PRODUCTION_POSITIVE_SQL}) d
WINDOW w AS (ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)"""


def production_invalid_rows(spark: SparkSession, data_dir: str,
                            store: TableStore | None = None) -> DataFrame:
    """Rows the KPI jobs reject or clamp, with the first failing check.

    They are also written to the ``production_quarantine`` table, in place of what
    an earlier run found in the same source.
    """
    bad = prod.production_invalid_rows(read(spark, data_dir, "production_logs"))
    st = store_for(spark, data_dir, "production_invalid_rows", store)
    st.append("production_quarantine", bad, load_id=source_id(data_dir))
    return bad


PRODUCTION_INVALID_ROWS_SQL = """
SELECT * FROM (
  SELECT date, mine_id, shift, tons_extracted, quality_grade,
         CASE WHEN tons_extracted IS NULL OR isnan(tons_extracted) THEN 'tons_missing'
              WHEN tons_extracted <= 0 THEN 'tons_not_positive'
              WHEN quality_grade IS NOT NULL AND NOT isnan(quality_grade)
                   AND (quality_grade < 0 OR quality_grade > 10) THEN 'grade_out_of_range'
         END AS reason
  FROM production_logs) t
WHERE reason IS NOT NULL"""


def duplicate_log_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date, mine, shift) keys reported more than once: replays against conflicts."""
    return prod.duplicate_log_keys(read(spark, data_dir, "production_logs"))


DUPLICATE_LOG_KEYS_SQL = """
SELECT date, mine_id, shift, sum(copies) AS log_rows, count(*) AS distinct_rows,
       count(DISTINCT CASE WHEN isnan(tons_extracted) THEN NULL ELSE tons_extracted END)
           AS tons_values
FROM (SELECT date, mine_id, shift, tons_extracted, quality_grade, count(*) AS copies
      FROM production_logs GROUP BY ALL) w
GROUP BY date, mine_id, shift HAVING sum(copies) >= 2"""


def unknown_mine_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine ids in the logs that the mine dimension lacks, and what they carry."""
    return prod.unknown_mine_logs(read(spark, data_dir, "production_logs"),
                                  read(spark, data_dir, "mines"))


UNKNOWN_MINE_LOGS_SQL = """
SELECT mine_id, count(*) AS log_rows,
       coalesce(sum(CASE WHEN tons_extracted > 0 AND NOT isnan(tons_extracted)
                         THEN tons_extracted END), 0) AS positive_tons,
       min(date) AS first_date, max(date) AS last_date
FROM production_logs
WHERE mine_id NOT IN (SELECT mine_id FROM mines WHERE mine_id IS NOT NULL)
GROUP BY mine_id"""


def days_without_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producing days with no sensor reading at all (the rebuild's fallback days)."""
    daily = prod.daily_production_positive(read(spark, data_dir, "production_logs"))
    sensor_days = (read(spark, data_dir, "equipment_sensors")
                   .select(F.to_date("timestamp").alias("date")).distinct())
    return (daily.join(sensor_days, "date", "left_anti")
            .select("date", "total_production_daily"))


DAYS_WITHOUT_SENSORS_SQL = f"""
SELECT date, total_production_daily FROM ({DAILY_PRODUCTION_POSITIVE_SQL}) d
WHERE date NOT IN (SELECT DISTINCT CAST("timestamp" AS DATE) FROM equipment_sensors
                   WHERE "timestamp" IS NOT NULL)"""


def conflicting_mine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine ids whose dimension rows disagree, splitting or doubling them in reports."""
    mines = read(spark, data_dir, "mines")
    versions = (mines.groupBy("mine_id", "mine_code", "mine_name", "location",
                              "operational_status").agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("mine_id")
            .agg(F.sum("n").alias("mine_rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1))


CONFLICTING_MINE_ROWS_SQL = """
SELECT mine_id, sum(n) AS mine_rows, count(*) AS versions
FROM (SELECT mine_id, mine_code, mine_name, location, operational_status, count(*) AS n
      FROM mines GROUP BY ALL) v
GROUP BY mine_id HAVING count(*) > 1"""


def mine_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard: production and mean grade per mine, ordered by mine id."""
    perf = prod.mine_performance(read(spark, data_dir, "production_logs"),
                                 read(spark, data_dir, "mines"))
    return (perf.orderBy("mine_id", "mine_name_with_code")
            .select("mine_name_with_code", "average_quality_grade", "total_records",
                    "total_production"))


MINE_PERFORMANCE_SQL = f"""
SELECT m.mine_name || ' (' || m.mine_code || ')' AS mine_name_with_code,
       avg(p.quality_grade) AS average_quality_grade, count(*) AS total_records,
       sum(p.tons_extracted) AS total_production
FROM {_POSITIVE} p JOIN mines m ON p.mine_id = m.mine_id
GROUP BY m.mine_id, m.mine_name, m.mine_code
ORDER BY m.mine_id"""


def approx_mine_tonnage_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median positive shift tonnage per mine."""
    return prod.approx_mine_tonnage_median(read(spark, data_dir, "production_logs"))


def scan_production_range(spark: SparkSession, data_dir: str, start: str = RANGE_START,
                          end: str = RANGE_END) -> DataFrame:
    """Production rows dated in [start, end], ordered by date, mine and shift."""
    logs = read(spark, data_dir, "production_logs")
    return (logs.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .orderBy("date", "mine_id", "shift"))


SCAN_PRODUCTION_RANGE_SQL = f"""
SELECT * FROM production_logs WHERE date BETWEEN DATE '{RANGE_START}' AND DATE '{RANGE_END}'
ORDER BY date, mine_id, shift"""


def mine_status_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per mine with its newest state, so that reports join each mine once."""
    return prod.mine_status_current(read(spark, data_dir, "mine_versions"))


MINE_STATUS_CURRENT_SQL = r"""
SELECT mine_id, mine_code, mine_name, location,
       CASE WHEN status <> '' THEN upper(status[1]) || lower(status[2:]) END AS operational_status, recorded_at
FROM (SELECT *, regexp_replace(operational_status, '^\s+|\s+$', '', 'g') AS status,
             row_number() OVER (PARTITION BY mine_id ORDER BY recorded_at DESC NULLS LAST, version_id DESC) AS turn
      FROM mine_versions) v
WHERE turn = 1"""


def tonnage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a tonnage far above their mine's usual, which inflate the KPIs of their day."""
    return prod.tonnage_outliers(read(spark, data_dir, "production_logs"))


TONNAGE_OUTLIERS_SQL = """
WITH p AS (SELECT * FROM production_logs WHERE tons_extracted > 0 AND NOT isnan(tons_extracted)),
m AS (SELECT mine_id, quantile_disc(tons_extracted, 0.5) AS usual_tons FROM p GROUP BY mine_id),
d AS (SELECT date, sum(tons_extracted) AS day_tons FROM p GROUP BY date)
SELECT date, mine_id, shift, tons_extracted, usual_tons, tons_extracted / day_tons AS share_of_day
FROM p JOIN m USING (mine_id) JOIN d USING (date)
WHERE tons_extracted > 10 * usual_tons"""
