"""Observed weather per date, seasonal stand-ins, and resolution per calendar day.

Weather is tiny next to production and sensor data (one row per local date),
but it is still computed as Spark jobs so the same plans run on any history
length: the latest observation is a decomposable ``max`` over a struct, not a
sorted window, and the calendar spine is generated in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.columns import REBUILD_RAIN_LABELS, rain_label, round1

# How old an observation may be to be used: the forecast service serves the
# last 92 days, and older or future days fall back to the seasonal stand-in.
OBSERVATION_MAX_AGE_DAYS = 92

# Seasonal stand-in parameters: months, base temperature (C), chance of rain,
# maximum rain (mm). Temperature is base plus an offset in [-2, 3).
SEASONS = (
    ((12, 1, 2), 26.0, 0.7, 25.0),
    ((6, 7, 8), 27.0, 0.2, 8.0),
)
OTHER_SEASON = (26.5, 0.4, 15.0)
TEMPERATURE_SPREAD = (-2.0, 3.0)


def weather_latest_observation(flat: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per date (and ``keys``), the newest complete figures across all fetches, rounded and labelled.

    ``max`` over a struct ordered (fetched_at, payload_id) picks the latest
    fetch, ties to the larger payload id, and combines map-side.
    """
    complete = flat.where(F.col("date").isNotNull()
                          & F.col("temperature_mean").isNotNull()
                          & F.col("precipitation_sum").isNotNull())
    latest = (complete.groupBy(*keys, "date")
              .agg(F.max(F.struct("fetched_at", "payload_id", "temperature_mean",
                                  "precipitation_sum")).alias("m")))
    return latest.select(
        *keys, "date",
        round1("m.temperature_mean").alias("temperature_mean"),
        round1("m.precipitation_sum").alias("precipitation_sum"),
        rain_label("m.precipitation_sum", REBUILD_RAIN_LABELS).alias("weather_impact"),
        F.col("m.payload_id").alias("payload_id"))


def weather_revisions(flat: DataFrame) -> DataFrame:
    """Dates whose complete figures changed between fetches, with their spread."""
    complete = flat.where(F.col("date").isNotNull()
                          & F.col("temperature_mean").isNotNull()
                          & F.col("precipitation_sum").isNotNull())
    per_pair = (complete.groupBy("date", "temperature_mean", "precipitation_sum")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_pair.groupBy("date")
            .agg(F.sum("n").alias("fetches"), F.count(F.lit(1)).alias("versions"),
                 F.min("precipitation_sum").alias("min_rain"),
                 F.max("precipitation_sum").alias("max_rain"),
                 F.min("temperature_mean").alias("min_temperature"),
                 F.max("temperature_mean").alias("max_temperature"))
            .where(F.col("versions") >= 2))


def _unit_uniform(d: Column, tag: str) -> Column:
    """A repeatable number in [0, 1) from the date and a tag.

    The first 8 hex digits of md5('<yyyy-MM-dd>:<tag>') read as an unsigned
    32-bit integer, divided by 2**32.
    """
    text = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(":" + tag))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(2.0 ** 32)


def _season_param(d: Column, index: int) -> Column:
    m = F.month(d)
    expr = None
    for months, *params in SEASONS:
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(params[index])) if expr is None else expr.when(
            cond, F.lit(params[index]))
    return expr.otherwise(F.lit(OTHER_SEASON[index]))


def impute_seasonal_weather(d: Column) -> tuple[Column, Column, Column]:
    """Seasonal stand-in for date ``d``: (temperature, rain, label).

    Repeatable across runs and engines: the random draws are hashes of the
    date. The label is taken from the unrounded rain.
    """
    low, high = TEMPERATURE_SPREAD
    temp = _season_param(d, 0) + F.lit(low) + _unit_uniform(d, "temperature") * F.lit(high - low)
    wet = _unit_uniform(d, "rain_chance") < _season_param(d, 1)
    rain = F.when(wet, _unit_uniform(d, "rain_amount") * _season_param(d, 2)).otherwise(F.lit(0.0))
    return round1(temp), round1(rain), rain_label(rain, REBUILD_RAIN_LABELS)


def resolve_dates(dates: DataFrame, observed: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Weather for each row of ``dates`` (one row per ``date``; other columns are kept).

    The observation is used when the date is 0 to 92 days before ``as_of`` and
    observed; otherwise the seasonal stand-in. ``weather_source`` says which.
    Joining onto the caller's rows directly avoids computing them twice.
    """
    as_of_c = F.lit(as_of).cast("date")
    obs = observed.select("date", F.col("temperature_mean").alias("obs_temp"),
                          F.col("precipitation_sum").alias("obs_rain"),
                          F.col("weather_impact").alias("obs_label"))
    joined = dates.join(obs, "date", "left")
    age = F.datediff(as_of_c, F.col("date"))
    use_obs = (age >= 0) & (age <= OBSERVATION_MAX_AGE_DAYS) & F.col("obs_rain").isNotNull()
    temp, rain, label = impute_seasonal_weather(F.col("date"))
    return joined.select(
        *dates.columns,
        F.when(use_obs, F.col("obs_temp")).otherwise(temp).alias("temperature_mean"),
        F.when(use_obs, F.col("obs_rain")).otherwise(rain).alias("precipitation_sum"),
        F.when(use_obs, F.col("obs_label")).otherwise(label).alias("weather_impact"),
        F.when(use_obs, F.lit("observed")).otherwise(F.lit("imputed")).alias("weather_source"))


def calendar_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive; empty if start > end."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    return (spark.range(1)
            .where(s <= e)
            .select(F.explode(F.sequence(s, e)).alias("date")))


def resolve_weather(spark: SparkSession, observed: DataFrame, start, end, as_of) -> DataFrame:
    """Resolved weather for every calendar day of [start, end]."""
    return resolve_dates(calendar_spine(spark, start, end), observed, as_of)
