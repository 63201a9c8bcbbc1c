"""Jobs over landed weather responses.

The ``*_SQL`` constants state the same results as plain SQL over tables of the
same names; tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.operators import weather as w
from shiftmetrics.plans.common import AS_OF, WEATHER_END, WEATHER_START, read, source_id, store_for
from shiftmetrics.sinks.store import TableStore
from shiftmetrics.sources import weather as src


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "weather_payloads")


def observed_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest complete observation per local date (helper of several jobs)."""
    return w.weather_latest_observation(src.weather_json_flatten(_payloads(spark, data_dir)))


def weather_json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed response and position of its daily arrays."""
    return src.weather_json_flatten(_payloads(spark, data_dir))


WEATHER_JSON_FLATTEN_SQL = """
WITH p AS (
  SELECT payload_id, fetched_at, CAST(body AS JSON) AS j
  FROM weather_payloads WHERE json_valid(body) AND trim(body) <> ''),
usable AS (
  SELECT * FROM p
  WHERE json_type(j) = 'OBJECT'
    AND json_type(j, '$.daily.time') = 'ARRAY'
    AND json_type(j, '$.daily.temperature_2m_mean') = 'ARRAY'
    AND json_type(j, '$.daily.precipitation_sum') = 'ARRAY'
    AND NOT coalesce(TRY_CAST(json_extract_string(j, '$.error') AS BOOLEAN), false)),
pos AS (
  SELECT payload_id, fetched_at, j,
         unnest(range(CAST(json_array_length(j, '$.daily.time') AS BIGINT))) AS position
  FROM usable)
SELECT payload_id, CAST(position AS INTEGER) AS position, fetched_at,
       TRY_CAST(json_extract_string(j, '$.daily.time[' || position || ']') AS DATE) AS date,
       TRY_CAST(json_extract_string(j, '$.daily.temperature_2m_mean[' || position || ']')
                AS DOUBLE) AS temperature_mean,
       TRY_CAST(json_extract_string(j, '$.daily.precipitation_sum[' || position || ']')
                AS DOUBLE) AS precipitation_sum
FROM pos"""


def weather_latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One observed record per local date: newest complete fetch, rounded, labelled."""
    return observed_weather(spark, data_dir)


WEATHER_LATEST_OBSERVATION_SQL = f"""
SELECT date,
       CAST(round(CAST(temperature_mean AS DECIMAL(38, 10)), 1) AS DOUBLE) AS temperature_mean,
       CAST(round(CAST(precipitation_sum AS DECIMAL(38, 10)), 1) AS DOUBLE)
           AS precipitation_sum,
       CASE WHEN precipitation_sum > 10 THEN 'Heavy Rain' WHEN precipitation_sum > 0
            THEN 'Light Rain' ELSE 'Clear' END AS weather_impact,
       payload_id
FROM (SELECT *, row_number() OVER (PARTITION BY date
                                   ORDER BY fetched_at DESC, payload_id DESC) AS rn
      FROM ({WEATHER_JSON_FLATTEN_SQL}) f
      WHERE date IS NOT NULL AND temperature_mean IS NOT NULL
        AND precipitation_sum IS NOT NULL) t
WHERE rn = 1"""


# Seasonal stand-in: month parameters and hashed draws in [0, 1).
SEASONAL_WEATHER_SQL = """
SELECT d AS date,
       CASE WHEN month(d) IN (12, 1, 2) THEN 26.0 WHEN month(d) IN (6, 7, 8) THEN 27.0
            ELSE 26.5 END - 2.0 + 5.0 * u('temperature') AS temp_raw,
       CASE WHEN u('rain_chance') < CASE WHEN month(d) IN (12, 1, 2) THEN 0.7
                                         WHEN month(d) IN (6, 7, 8) THEN 0.2 ELSE 0.4 END
            THEN u('rain_amount') * CASE WHEN month(d) IN (12, 1, 2) THEN 25.0
                                         WHEN month(d) IN (6, 7, 8) THEN 8.0 ELSE 15.0 END
            ELSE 0.0 END AS rain_raw
FROM spine"""


def _seasonal_sql(spine: str) -> str:
    def u(tag: str) -> str:
        return (f"(CAST(('0x' || substr(md5(strftime(d, '%Y-%m-%d') || ':{tag}'), 1, 8))"
                f" AS BIGINT) / 4294967296.0)")
    body = SEASONAL_WEATHER_SQL
    for tag in ("temperature", "rain_chance", "rain_amount"):
        body = body.replace(f"u('{tag}')", u(tag))
    return body.replace("FROM spine", f"FROM ({spine}) s")


def impute_seasonal_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal stand-in weather of every date that has a production log."""
    dates = read(spark, data_dir, "production_logs").select("date").where("date IS NOT NULL").distinct()
    temperature, rain, label = w.impute_seasonal_weather(F.col("date"))
    return dates.select("date", temperature.alias("temperature_mean"), rain.alias("precipitation_sum"), label.alias("weather_impact"))


IMPUTE_SEASONAL_WEATHER_SQL = f"""
SELECT date, CAST(round(CAST(temp_raw AS DECIMAL(38, 10)), 1) AS DOUBLE) AS temperature_mean,
       CAST(round(CAST(rain_raw AS DECIMAL(38, 10)), 1) AS DOUBLE) AS precipitation_sum,
       CASE WHEN rain_raw > 10 THEN 'Heavy Rain' WHEN rain_raw > 0 THEN 'Light Rain' ELSE 'Clear' END AS weather_impact
FROM ({_seasonal_sql("SELECT DISTINCT date AS d FROM production_logs WHERE date IS NOT NULL")}) s"""


def _resolve_sql(spine: str, as_of: str) -> str:
    return f"""
SELECT date,
       CASE WHEN use_obs THEN obs_temp
            ELSE CAST(round(CAST(temp_raw AS DECIMAL(38, 10)), 1) AS DOUBLE) END
           AS temperature_mean,
       CASE WHEN use_obs THEN obs_rain
            ELSE CAST(round(CAST(rain_raw AS DECIMAL(38, 10)), 1) AS DOUBLE) END
           AS precipitation_sum,
       CASE WHEN use_obs THEN obs_label
            WHEN rain_raw > 10 THEN 'Heavy Rain' WHEN rain_raw > 0 THEN 'Light Rain'
            ELSE 'Clear' END AS weather_impact,
       CASE WHEN use_obs THEN 'observed' ELSE 'imputed' END AS weather_source
FROM (SELECT s.date, s.temp_raw, s.rain_raw, o.temperature_mean AS obs_temp,
             o.precipitation_sum AS obs_rain, o.weather_impact AS obs_label,
             o.date IS NOT NULL AND DATE '{as_of}' - s.date BETWEEN 0 AND 92 AS use_obs
      FROM ({_seasonal_sql(spine)}) s
      LEFT JOIN ({WEATHER_LATEST_OBSERVATION_SQL}) o ON o.date = s.date) r"""


def resolve_weather(spark: SparkSession, data_dir: str, start: str = WEATHER_START,
                    end: str = WEATHER_END, as_of: str = AS_OF) -> DataFrame:
    """One weather record per calendar date of [start, end], observed or imputed."""
    return w.resolve_weather(spark, observed_weather(spark, data_dir), start, end, as_of)


RESOLVE_WEATHER_SQL = _resolve_sql(
    f"SELECT CAST(range AS DATE) AS d FROM range(DATE '{WEATHER_START}', "
    f"DATE '{WEATHER_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY)", AS_OF)


def resolved_for_dates_sql(dates_sql: str, as_of: str) -> str:
    """SQL resolving the weather of the dates selected by ``dates_sql`` (column ``date``)."""
    return _resolve_sql(f"SELECT date AS d FROM ({dates_sql}) x", as_of)


def weather_payload_rejects(spark: SparkSession, data_dir: str,
                            store: TableStore | None = None) -> DataFrame:
    """Responses that yield no daily figures, with the reason; also quarantined."""
    rejects = src.weather_payload_rejects(_payloads(spark, data_dir))
    st = store_for(spark, data_dir, "weather_payload_rejects", store)
    st.append("weather_payload_quarantine", rejects, load_id=source_id(data_dir))
    return rejects


WEATHER_PAYLOAD_REJECTS_SQL = """
SELECT payload_id, fetched_at, request_date,
       CASE WHEN trim(body) = '' THEN 'empty'
            WHEN NOT json_valid(body) THEN 'invalid_json'
            WHEN json_type(CAST(body AS JSON)) = 'OBJECT'
                 AND coalesce(TRY_CAST(json_extract_string(CAST(body AS JSON), '$.error')
                                       AS BOOLEAN), false) THEN 'error'
            WHEN json_type(CAST(body AS JSON)) <> 'OBJECT'
                 OR coalesce(json_type(CAST(body AS JSON), '$.daily.time'), '') <> 'ARRAY'
                 OR coalesce(json_type(CAST(body AS JSON), '$.daily.temperature_2m_mean'), '')
                    <> 'ARRAY'
                 OR coalesce(json_type(CAST(body AS JSON), '$.daily.precipitation_sum'), '')
                    <> 'ARRAY' THEN 'no_daily'
       END AS reason
FROM weather_payloads
WHERE trim(body) = '' OR NOT json_valid(body)
   OR json_type(CAST(body AS JSON)) <> 'OBJECT'
   OR coalesce(TRY_CAST(json_extract_string(CAST(body AS JSON), '$.error') AS BOOLEAN), false)
   OR coalesce(json_type(CAST(body AS JSON), '$.daily.time'), '') <> 'ARRAY'
   OR coalesce(json_type(CAST(body AS JSON), '$.daily.temperature_2m_mean'), '') <> 'ARRAY'
   OR coalesce(json_type(CAST(body AS JSON), '$.daily.precipitation_sum'), '') <> 'ARRAY'"""


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates whose observed weather changed between fetches."""
    return w.weather_revisions(src.weather_json_flatten(_payloads(spark, data_dir)))


WEATHER_REVISIONS_SQL = f"""
SELECT date, count(*) AS fetches,
       count(DISTINCT (temperature_mean, precipitation_sum)) AS versions,
       min(precipitation_sum) AS min_rain, max(precipitation_sum) AS max_rain,
       min(temperature_mean) AS min_temperature, max(temperature_mean) AS max_temperature
FROM ({WEATHER_JSON_FLATTEN_SQL}) f
WHERE date IS NOT NULL AND temperature_mean IS NOT NULL AND precipitation_sum IS NOT NULL
GROUP BY date HAVING count(DISTINCT (temperature_mean, precipitation_sum)) >= 2"""


def weather_source_mix_monthly(spark: SparkSession, data_dir: str, start: str = WEATHER_START,
                               end: str = WEATHER_END, as_of: str = AS_OF) -> DataFrame:
    """Per calendar month of [start, end]: days with observed and with stand-in weather.

    Shows how much of any rain analysis over the month rests on imputation.
    """
    resolved = w.resolve_weather(spark, observed_weather(spark, data_dir), start, end, as_of)
    return (resolved.groupBy(F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.count(F.when(F.col("weather_source") == "observed", 1)).alias("observed_days"),
                 F.count(F.when(F.col("weather_source") == "imputed", 1)).alias("imputed_days")))


WEATHER_SOURCE_MIX_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days,
       count(*) FILTER (WHERE weather_source = 'observed') AS observed_days,
       count(*) FILTER (WHERE weather_source = 'imputed') AS imputed_days
FROM ({RESOLVE_WEATHER_SQL}) r GROUP BY 1"""
