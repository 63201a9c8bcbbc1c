"""The two definitions of the daily KPI table.

*Rebuild* (whole table): positive shift rows only; utilization and fuel pooled
over every reading of the day; days without readings get fallback figures;
fuel efficiency per thousand tons; rain labelled Clear / Light / Heavy.

*Range* (date-range refresh): every shift row with bad tonnage clamped to 0;
utilization and fuel averaged per machine first, then over machines; days
without readings stay NULL; fuel efficiency per ton; rain labelled
No / Low / High.

Both reduce each source to one row per date before joining, so the joins see
calendar-sized inputs however large the logs and readings grow.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.functions.columns import RANGE_RAIN_LABELS, nan_to_null, rain_label
from shiftmetrics.operators.equipment import equipment_daily, fleet_daily_by_machine, \
    fleet_daily_pooled
from shiftmetrics.operators.production import daily_production_clamped, \
    daily_production_positive
from shiftmetrics.operators.weather import resolve_dates
from shiftmetrics.sources.tables import KPI_COLUMNS


@dataclass(frozen=True)
class RebuildDefaults:
    """Figures the rebuild uses where data is missing."""
    utilization_without_readings: float = 85.0
    fuel_without_readings: float = 20.0
    efficiency_without_fuel: float = 2.5
    efficiency_scale: float = 1000.0  # litres per thousand tons


REBUILD = RebuildDefaults()


def daily_metrics_rebuild(logs: DataFrame, readings: DataFrame, observed_weather: DataFrame,
                          as_of: dt.date | str, defaults: RebuildDefaults = REBUILD) -> DataFrame:
    """Whole-table KPI rows, one per date with positive production."""
    return rebuild_rows(daily_production_positive(logs), fleet_daily_pooled(readings), observed_weather, as_of, defaults)


def rebuild_rows(prod: DataFrame, fleet: DataFrame, observed_weather: DataFrame, as_of: dt.date | str,
                 defaults: RebuildDefaults = REBUILD) -> DataFrame:
    """Whole-table KPI rows out of the daily production and the pooled figures of the fleet."""
    fleet = fleet.select(
        "date", F.col("utilization").alias("pooled_util"), F.col("avg_fuel").alias("pooled_fuel"),
        F.lit(True).alias("has_readings"))
    day = prod.join(fleet, "date", "left")
    has = F.coalesce(F.col("has_readings"), F.lit(False))
    util = F.when(has, F.col("pooled_util")).otherwise(F.lit(defaults.utilization_without_readings))
    fuel = F.when(has, F.coalesce(F.col("pooled_fuel"), F.lit(0.0))).otherwise(
        F.lit(defaults.fuel_without_readings))
    total = F.col("total_production_daily")
    efficiency = F.when((fuel > 0) & (total > 0),
                        fuel / total * F.lit(defaults.efficiency_scale)).otherwise(
        F.lit(defaults.efficiency_without_fuel))
    kpis = day.select("date", "total_production_daily",
                      F.coalesce(F.col("average_quality_grade"), F.lit(0.0))
                      .alias("average_quality_grade"),
                      util.alias("equipment_utilization"),
                      efficiency.alias("fuel_efficiency"))
    return (resolve_dates(kpis, observed_weather, as_of)
            .select(*KPI_COLUMNS[:5], F.col("precipitation_sum").alias("rainfall_mm"),
                    "weather_impact"))


def _day_start(d) -> F.Column:
    return F.lit(d).cast("date").cast("timestamp_ntz")


def readings_in_range(readings: DataFrame, start, end) -> DataFrame:
    """Readings whose calendar day lies in [start, end], written as a timestamp range.

    ``start 00:00 <= timestamp < (end + 1 day) 00:00`` reaches the Parquet
    reader as pushed filters, so row groups outside the range are skipped.
    """
    return readings.where((F.col("timestamp") >= _day_start(start))
                          & (F.col("timestamp") < F.date_add(F.lit(end).cast("date"), 1)
                             .cast("timestamp_ntz")))


def logs_in_range(logs: DataFrame, start, end) -> DataFrame:
    return logs.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def daily_metrics_range(logs: DataFrame, readings: DataFrame, observed_weather: DataFrame,
                        start: dt.date | str, end: dt.date | str,
                        as_of: dt.date | str) -> DataFrame:
    """Date-range KPI rows, one per date in [start, end] with any log row."""
    prod = daily_production_clamped(logs_in_range(logs, start, end))
    machines = fleet_daily_by_machine(equipment_daily(readings_in_range(readings, start, end)))
    day = prod.join(machines.select("date", "utilization", "avg_fuel"), "date", "left")
    total = F.col("total_production_daily")
    efficiency = F.when(total > 0, F.col("avg_fuel") / total).otherwise(F.lit(0.0))
    kpis = day.select("date", "total_production_daily", "average_quality_grade",
                      F.col("utilization").alias("equipment_utilization"),
                      efficiency.alias("fuel_efficiency"))
    rain = F.coalesce(F.col("precipitation_sum"), F.lit(0.0))
    return (resolve_dates(kpis, observed_weather, as_of)
            .select(*KPI_COLUMNS[:5], rain.alias("rainfall_mm"),
                    rain_label(rain, RANGE_RAIN_LABELS).alias("weather_impact")))


def kpi_definition_diff(rebuild: DataFrame, range_kpis: DataFrame, start, end) -> DataFrame:
    """Both definitions side by side per date of [start, end] that either has."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    r = rebuild.where(F.col("date").between(s, e)).select(
        "date", F.col("total_production_daily").alias("rebuild_total"),
        F.col("average_quality_grade").alias("rebuild_grade"),
        F.col("equipment_utilization").alias("rebuild_utilization"),
        F.col("fuel_efficiency").alias("rebuild_fuel_efficiency"))
    g = range_kpis.select(
        "date", F.col("total_production_daily").alias("range_total"),
        F.col("average_quality_grade").alias("range_grade"),
        F.col("equipment_utilization").alias("range_utilization"),
        F.col("fuel_efficiency").alias("range_fuel_efficiency"))
    return (r.join(g, "date", "full_outer")
            .select("date", "rebuild_total", "range_total", "rebuild_grade", "range_grade",
                    "rebuild_utilization", "range_utilization", "rebuild_fuel_efficiency",
                    "range_fuel_efficiency"))


# Tons by which a stored total may differ from its logs.
TOTAL_TOLERANCE = 0.01


def stale_kpi_dates(stored: DataFrame, logs: DataFrame, tolerance: float = TOTAL_TOLERANCE) -> DataFrame:
    """Dates on which the stored KPI table and the production logs disagree, with the first reason that applies.

    ``missing``: output was logged, but nothing is stored. ``orphan``: stored without a log.
    ``repeated``: stored more than once. ``differs``: the stored total is unusable or off by more
    than ``tolerance``. Both tables are reduced to one row per date before they are compared.
    """
    total = nan_to_null("total_production_daily")
    kept = stored.groupBy("date").agg(F.count("*").alias("n"), F.max(total).alias("total"))
    source = daily_production_clamped(logs).select("date", F.col("total_production_daily").alias("source_total"))
    rows = F.coalesce("n", F.lit(0))
    stored_total = F.when(rows == 1, F.col("total"))
    off = F.coalesce(F.abs(stored_total - F.col("source_total")) > tolerance, F.lit(True))
    # A day without output may be stored or not: the two KPI definitions differ there.
    reason = (F.when(rows == 0, F.when(F.col("source_total") > 0, "missing"))
              .when(F.col("source_total").isNull(), "orphan").when(rows > 1, "repeated").when(off, "differs"))
    return kept.join(source, "date", "full_outer").select(
        "date", reason.alias("reason"), rows.alias("stored_rows"), stored_total.alias("stored_total"), "source_total").where("reason IS NOT NULL")


def replace_batch_dates(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows on dates absent from the batch, plus every batch row.

    Stored rows inside the refreshed range survive when the batch has no row
    for their date. The batch dates form a calendar-sized key set.
    """
    batch_dates = batch.select("date").distinct()
    kept = stored.join(batch_dates, "date", "left_anti")
    return kept.select(*KPI_COLUMNS).unionByName(batch.select(*KPI_COLUMNS))
