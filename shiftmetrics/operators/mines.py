"""Figures per mine: production with the machines, weather and status that each mine had at the time.

Readings are reduced to one row per machine and day before any join, so the joins
see rows in proportion to machines and days and not to readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.functions.columns import (
    calendar_day,
    clamp_non_negative,
    is_active,
    machine_id,
    month_start,
    nan_to_null,
    one_spelling,
    share_pct,
)
from shiftmetrics.functions.parts import parts_for
from shiftmetrics.operators.as_of import join_as_of, spans
from shiftmetrics.operators.equipment import FUEL_SENTINEL
from shiftmetrics.operators.production import mine_daily_production

# How long a reading's fuel rate is taken to hold when the next reading is missing.
MAX_HOURS_HELD = 24.0
_MICROS_PER_HOUR = 3_600_000_000


def with_mine(machine_days: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add the ``mine_id`` where each machine worked on its ``date``, NULL if nowhere.

    ``machine_days`` names machines in one spelling in ``machine``.
    """
    moves = spans(assignments.withColumn("machine", machine_id("equipment_id")), "machine", "valid_from", "assignment_id", ["mine_id"])
    return join_as_of(machine_days, moves, "machine", "date")


def at_mine(machine_days: DataFrame, assignments: DataFrame) -> DataFrame:
    """``with_mine`` without the rows of machines that worked at no mine."""
    return with_mine(machine_days, assignments).where(F.col("mine_id").isNotNull())


def mine_daily_metrics(logs: DataFrame, readings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per mine and logged date: output and grade, with utilization and fuel of the machines working there."""
    production = logs.groupBy("mine_id", "date").agg(
        F.sum(clamp_non_negative("tons_extracted")).alias("total_production"),
        F.avg(nan_to_null("quality_grade")).alias("average_quality_grade"))
    machine_days = (readings.where(F.col("equipment_id").isNotNull())
                    .groupBy(machine_id("equipment_id").alias("machine"), calendar_day("timestamp").alias("date"))
                    .agg(share_pct(is_active("status")).alias("utilization"), F.avg(nan_to_null("fuel_consumption")).alias("fuel")))
    machines = at_mine(machine_days, assignments).groupBy("mine_id", "date").agg(
        F.avg("utilization").alias("equipment_utilization"), F.avg("fuel").alias("fuel"))
    total = F.col("total_production")
    return production.join(machines, ["mine_id", "date"], "left").select(
        "mine_id", "date", "total_production", "average_quality_grade", "equipment_utilization",
        F.when(total > 0, F.col("fuel") / total).otherwise(F.lit(0.0)).alias("fuel_efficiency"))


def machine_day_litres(readings: DataFrame) -> DataFrame:
    """Litres that each machine burnt per day, every rate holding until the machine's next reading.

    Readings are split by machine and day, so a machine that sends very many is no one task's
    work. What the last reading of a day holds until is the first one of the machine's next day.
    """
    rate = F.col("fuel_consumption")
    counted = (readings.where(F.col("equipment_id").isNotNull() & F.col("timestamp").isNotNull()
                              & (rate >= 0) & ~F.isnan(rate) & (rate != FUEL_SENTINEL))
               .select(machine_id("equipment_id").alias("machine"), calendar_day("timestamp").alias("date"), "timestamp", rate.alias("rate")))
    # One shuffle serves both the removal of repeats and the order within a day.
    moments = (counted.repartition(parts_for(readings), "machine", "date").groupBy("machine", "date", "timestamp").agg(F.max("rate").alias("rate"))
               .withColumn("following", F.lead("timestamp").over(Window.partitionBy("machine", "date").orderBy("timestamp"))))

    def litres(start, end):
        hours = F.timestamp_diff("MICROSECOND", start, end) / _MICROS_PER_HOUR
        return F.when(hours > MAX_HOURS_HELD, MAX_HOURS_HELD).otherwise(hours)

    days = moments.groupBy("machine", "date").agg(
        F.sum(F.col("rate") * litres(F.col("timestamp"), F.col("following"))).alias("inside"),
        F.min("timestamp").alias("first"), F.max(F.struct("timestamp", "rate")).alias("last"))
    next_day = F.lead("first").over(Window.partitionBy("machine").orderBy("date"))
    return days.withColumn("next_day", next_day).select(
        "machine", "date", (F.coalesce("inside", F.lit(0.0)) + F.coalesce(
            F.col("last.rate") * litres(F.col("last.timestamp"), F.col("next_day")), F.lit(0.0))).alias("litres"))


def mine_fuel_per_ton(logs: DataFrame, readings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per mine and month: litres burnt by the machines there, tons produced, and their ratio."""
    burnt = (at_mine(machine_day_litres(readings), assignments)
             .groupBy("mine_id", month_start("date").alias("month")).agg(F.sum("litres").alias("litres")))
    produced = logs.groupBy("mine_id", month_start("date").alias("month")).agg(
        F.sum(clamp_non_negative("tons_extracted")).alias("total_production"))
    total = F.coalesce("total_production", F.lit(0.0))
    return burnt.join(produced, ["mine_id", "month"], "full_outer").select(
        "mine_id", "month", "litres", total.alias("total_production"),
        F.when(total > 0, F.col("litres") / total).alias("litres_per_ton"))


def mine_rain_effect(logs: DataFrame, sites: DataFrame, site_weather: DataFrame) -> DataFrame:
    """Per mine and rain label at its own site: producing days, mean output and mean rain.

    Days without an observation, and mines without a site, form the group without a label.
    """
    daily = mine_daily_production(logs).join(sites.select("mine_id", "site_id"), "mine_id", "left")
    return (daily.join(site_weather.select("site_id", "date", "precipitation_sum", "weather_impact"), ["site_id", "date"], "left")
            .groupBy("mine_id", "weather_impact")
            .agg(F.count("*").alias("days"), F.avg("total_production").alias("avg_production"), F.avg("precipitation_sum").alias("avg_rainfall")))


def production_by_mine_status(logs: DataFrame, versions: DataFrame) -> DataFrame:
    """Per mine and the status it had at the end of each producing date: days, output and their span."""
    states = spans(versions, "mine_id", "recorded_at", "version_id", ["operational_status"])
    # The last moment of the date is just before the next midnight.
    end = F.date_add("date", 1).cast("timestamp_ntz") - F.expr("INTERVAL '0.000001' SECOND")
    daily = join_as_of(mine_daily_production(logs).withColumn("end_of_day", end), states, "mine_id", "end_of_day")
    return (daily.groupBy("mine_id", one_spelling("operational_status").alias("operational_status"))
            .agg(F.count("*").alias("days"), F.sum("total_production").alias("total_production"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))
