"""Aggregations over equipment sensor readings, the largest table.

Readings are skewed: one conveyor sends about a tenth of all rows, and any
single machine may send far more. Every aggregate here is decomposable
(counts, sums, min/max, mergeable sketches), so Spark combines map-side and
the hot machine never lands whole in one task. The one order-dependent job,
downtime runs, is split by machine and hour and stitched with a prefix count
over the per-hour summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.functions.columns import (
    ACTIVE_STATUS,
    calendar_day,
    is_active,
    machine_id,
    month_start,
    nan_to_null,
    plain_status,
    share_pct,
    strict_bool,
)
from shiftmetrics.functions.parts import parts_for


def normalize_sensor_types(readings: DataFrame) -> DataFrame:
    """Strict boolean alerts and NaN fuel made NULL; every row kept."""
    return readings.select(
        "timestamp", "equipment_id", "status",
        nan_to_null("fuel_consumption").alias("fuel_consumption"),
        strict_bool("maintenance_alert").alias("maintenance_alert"))


def _reading_aggs() -> list:
    return [F.count(F.lit(1)).alias("readings"),
            share_pct(is_active("status")).alias("utilization"),
            F.avg(nan_to_null("fuel_consumption")).alias("avg_fuel")]


def equipment_daily(readings: DataFrame) -> DataFrame:
    """Per (calendar day, machine id as stored): count, utilization share, mean fuel."""
    return (readings.where(F.col("equipment_id").isNotNull())
            .groupBy(calendar_day("timestamp").alias("date"), "equipment_id")
            .agg(*_reading_aggs()))


def fleet_daily_pooled(readings: DataFrame) -> DataFrame:
    """Per calendar day over every reading, each reading weighing the same."""
    return (readings.groupBy(calendar_day("timestamp").alias("date"))
            .agg(*_reading_aggs()))


def reading_sums() -> list:
    """Sums that utilization and mean fuel follow from; those of several sets of readings add up."""
    fuel = nan_to_null("fuel_consumption")
    return [F.count(F.lit(1)).alias("readings"), F.sum(is_active("status")).alias("active_readings"),
            F.sum(fuel).alias("fuel_sum"), F.count(fuel).alias("fuel_n")]


def fleet_from_sums(sums: DataFrame) -> DataFrame:
    """``fleet_daily_pooled`` out of any number of ``reading_sums`` per date."""
    total = sums.groupBy("date").agg(*[F.sum(c).alias(c) for c in ("readings", "active_readings", "fuel_sum", "fuel_n")])
    return total.select("date", "readings", (F.col("active_readings") * 100.0 / F.col("readings")).alias("utilization"),
                        F.try_divide("fuel_sum", "fuel_n").alias("avg_fuel"))


def fleet_daily_by_machine(machine_days: DataFrame) -> DataFrame:
    """Per date, the mean of machine-day figures, so each machine weighs the same."""
    return (machine_days.groupBy("date")
            .agg(F.count(F.lit(1)).alias("machines"),
                 F.avg("utilization").alias("utilization"),
                 F.avg("avg_fuel").alias("avg_fuel")))


def maintenance_alerts_daily(readings: DataFrame) -> DataFrame:
    """Per calendar day: alerts raised, machines alerted, unreadable alert texts."""
    alert = F.col("maintenance_alert")
    return (readings.groupBy(calendar_day("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(alert == "True", 1)).alias("alerts"),
                 F.countDistinct(F.when(alert == "True", F.col("equipment_id")))
                 .alias("machines_alerted"),
                 F.count(F.when(alert.isNull() | ~alert.isin("True", "False"), 1))
                 .alias("unreadable_alerts")))


def equipment_utilization_monthly(readings: DataFrame) -> DataFrame:
    """Per (month, machine): readings, pooled utilization, mean fuel, days reporting.

    Reduced to (month, machine, day) first so the distinct-day count shuffles
    partial rows only.
    """
    per_day = (readings.where(F.col("equipment_id").isNotNull())
               .groupBy(month_start(calendar_day("timestamp")).alias("month"), "equipment_id",
                        calendar_day("timestamp").alias("day"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.sum(is_active("status")).alias("active"),
                    F.sum(nan_to_null("fuel_consumption")).alias("fuel_sum"),
                    F.count(nan_to_null("fuel_consumption")).alias("fuel_n")))
    return (per_day.groupBy("month", "equipment_id")
            .agg(F.sum("n").alias("readings"),
                 (F.sum("active") * 100.0 / F.sum("n")).alias("utilization"),
                 (F.sum("fuel_sum") / F.sum("fuel_n")).alias("avg_fuel"),
                 F.count(F.lit(1)).alias("active_days")))


def machine_activity_span(readings: DataFrame) -> DataFrame:
    """Per machine: first and last reading, count, distinct days reporting."""
    per_day = (readings.where(F.col("equipment_id").isNotNull())
               .groupBy("equipment_id", calendar_day("timestamp").alias("day"))
               .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                    F.count(F.lit(1)).alias("n")))
    return (per_day.groupBy("equipment_id")
            .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                 F.sum("n").alias("readings"), F.count(F.lit(1)).alias("reporting_days")))


def sensor_heavy_hitters(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Machines sending at least ``min_share`` of all readings.

    The denominator is a scalar subquery over the same scan: one number,
    evaluated once and inlined, so no join or single-partition step.
    """
    total = readings.select(F.count(F.lit(1))).scalar()
    counts = (readings.where(F.col("equipment_id").isNotNull())
              .groupBy("equipment_id").agg(F.count(F.lit(1)).alias("readings")))
    return (counts.withColumn("share", F.col("readings") / total)
            .where(F.col("share") >= F.lit(min_share)))


def duplicate_sensor_readings(readings: DataFrame) -> DataFrame:
    """Whole readings sent two or more times, with their copy count.

    Most readings are sent once, so they are dealt out before they are counted: a count
    per input file would hold nearly every row of it.
    """
    return (readings.repartition(parts_for(readings), "timestamp", "equipment_id")
            .groupBy("timestamp", "equipment_id", "status", "fuel_consumption",
                             "maintenance_alert")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def sensor_id_variants(readings: DataFrame) -> DataFrame:
    """Machine ids spelled several ways that differ only in case or outer white space."""
    per_text = (readings.where(F.col("equipment_id").isNotNull())
                .groupBy("equipment_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_text.groupBy(machine_id("equipment_id").alias("canonical_id"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("readings"))
            .where(F.col("variants") > 1))


def fleet_status_mix_daily(readings: DataFrame) -> DataFrame:
    """Per (calendar day, status text as sent, NULL included): reading count."""
    return (readings.groupBy(calendar_day("timestamp").alias("date"), "status")
            .agg(F.count(F.lit(1)).alias("readings")))


def approx_fuel_quantiles_daily(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily fuel median, p90 and p99 from a mergeable quantile sketch."""
    fuel = nan_to_null("fuel_consumption")
    return (readings.where(fuel.isNotNull())
            .groupBy(calendar_day("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(fuel, [0.5, 0.9, 0.99], accuracy).alias("q"))
            .select("date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_equipment_daily(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact daily reading count with a HyperLogLog estimate of distinct machines."""
    return (readings.groupBy(calendar_day("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("equipment_id", rsd).alias("machines")))


def equipment_downtime_intervals(readings: DataFrame, bucket: str = "hour") -> DataFrame:
    """Maximal runs of consecutive non-active readings per machine.

    Readings are ordered per machine by (timestamp, status with NULL first).
    A reading's run is identified by the number of active readings before it.
    That prefix count is computed in two levels so no machine's whole series
    sits in one task:

    1. per (machine, time bucket): active readings in the bucket;
    2. per machine, a running sum over those small bucket rows gives each
       bucket's offset;
    3. inside a bucket, a window over only that bucket's readings adds the
       local count.

    Non-active readings are then grouped by (machine, prefix count); min, max
    and count combine map-side, so even one very long outage is reduced in
    parallel.
    """
    rows = (readings.where(F.col("equipment_id").isNotNull())
            .select("equipment_id", "timestamp", "status",
                    F.date_trunc(bucket, "timestamp").alias("bucket"),
                    F.when(F.col("status") == ACTIVE_STATUS, 1).otherwise(0).alias("act")))
    per_bucket = rows.groupBy("equipment_id", "bucket").agg(F.sum("act").alias("bucket_active"))
    offsets = per_bucket.select(
        "equipment_id", "bucket",
        F.coalesce(F.sum("bucket_active").over(
            Window.partitionBy("equipment_id").orderBy("bucket")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    local = Window.partitionBy("equipment_id", "bucket").orderBy(
        F.col("timestamp").asc(), F.col("status").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    keyed = (rows.withColumn("local_active", F.coalesce(F.sum("act").over(local), F.lit(0)))
             .where(F.col("act") == 0)
             .join(offsets, ["equipment_id", "bucket"], "inner")
             .withColumn("run_key", F.col("offset") + F.col("local_active")))
    return (keyed.groupBy("equipment_id", "run_key")
            .agg(F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"),
                 F.count(F.lit(1)).alias("readings"))
            .select("equipment_id", "start_ts", "end_ts", "readings"))


# Fuel figures the feed sends when a sensor fails rather than measures.
FUEL_SENTINEL = 9999.0


def fuel_reading_faults_daily(readings: DataFrame) -> DataFrame:
    """Per calendar day: readings and how many carry a missing, NaN, negative or sentinel fuel.

    These faults bias the fleet's mean fuel and hence fuel efficiency; the
    counts tell which days to distrust or re-ingest.
    """
    fuel = F.col("fuel_consumption")
    return (readings.groupBy(calendar_day("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(fuel.isNull(), 1)).alias("null_fuel"),
                 F.count(F.when(F.isnan(fuel), 1)).alias("nan_fuel"),
                 F.count(F.when(~F.isnan(fuel) & (fuel < 0), 1)).alias("negative_fuel"),
                 F.count(F.when(fuel == FUEL_SENTINEL, 1)).alias("sentinel_fuel")))


MAINTENANCE_STATUS = "maintenance"
_MICROS_PER_HOUR = 3_600_000_000


def maintenance_response_times(readings: DataFrame) -> DataFrame:
    """Per machine and time its maintenance began to answer alerts: the first of them, their number and the wait.

    Alerts that nothing answered yet form one row per machine. Alerts are matched within a machine's
    day first. What is left open after a day, one row, takes the first maintenance of a later day.
    """
    moment = F.col("timestamp")
    in_maintenance = F.coalesce(plain_status("status") == MAINTENANCE_STATUS, F.lit(False))
    alerting = ~in_maintenance & F.coalesce(F.col("maintenance_alert") == "True", F.lit(False))
    moments = (readings.where(F.col("equipment_id").isNotNull() & (in_maintenance | alerting))
               .select(machine_id("equipment_id").alias("equipment_id"), calendar_day(moment).alias("date"), "timestamp",
                       F.when(alerting, moment).alias("alert"), F.when(in_maintenance, moment).alias("maintained"))
               # One shuffle serves the removal of repeats and all steps within a day.
               .repartition("equipment_id", "date").groupBy("equipment_id", "date", "timestamp")
               .agg(F.max("alert").alias("alert"), F.max("maintained").alias("maintained")))
    # Running backwards, the smallest maintenance time so far is the next one.
    backwards = Window.partitionBy("equipment_id", "date").orderBy(F.desc("timestamp")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = (moments.withColumn("answered_at", F.min("maintained").over(backwards)).where(F.col("alert").isNotNull())
                .groupBy("equipment_id", "date", "answered_at").agg(F.min("alert").alias("first_alert"), F.count("alert").alias("alerts")))
    later_days = Window.partitionBy("equipment_id").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy("equipment_id", "date").agg(F.min("maintained").alias("first_maintained"))
            .select("equipment_id", "date", F.min("first_maintained").over(later_days).alias("later")))
    return (same_day.join(days, ["equipment_id", "date"])
            .groupBy("equipment_id", F.coalesce("answered_at", "later").alias("answered_at"))
            .agg(F.min("first_alert").alias("first_alert"), F.sum("alerts").alias("alerts"))
            .withColumn("hours_waited", F.timestamp_diff("MICROSECOND", F.col("first_alert"), F.col("answered_at")) / _MICROS_PER_HOUR))


def status_readings(readings: DataFrame) -> DataFrame:
    """``equipment_id, status, timestamp`` of readings that name a machine and a status, both in one spelling."""
    status = plain_status("status")
    return (readings.where(F.col("equipment_id").isNotNull() & (status != ""))
            .select(machine_id("equipment_id").alias("equipment_id"), status.alias("status"), "timestamp"))


def latest_runs(rows: DataFrame, late_days: int = 10) -> DataFrame:
    """Those ``status_readings`` that each machine's current status and its start can still depend on.

    These are the readings of the current status since the last other one, and that one. Whatever arrives
    later, no reading before it matters again. Readings over ``late_days`` older than the machine's newest
    are reduced to the first of them, since none can arrive between them any more.
    """
    order = F.struct("timestamp", "status")
    newest_first = Window.partitionBy("equipment_id").orderBy(F.desc("timestamp"), F.desc("status"))
    ends = (rows.groupBy("equipment_id", "status").agg(F.max("timestamp").alias("timestamp"))
            .select("equipment_id", F.col("timestamp").alias("last_seen"), F.lead(order).over(newest_first).alias("other"),
                    F.row_number().over(newest_first).alias("turn"))
            .where(F.col("turn") == 1))
    recent = F.when(F.col("timestamp") >= F.col("last_seen") - F.make_dt_interval(F.lit(late_days)), F.col("timestamp"))
    return (rows.join(ends, "equipment_id").where(F.col("other").isNull() | (order >= F.col("other")))
            .groupBy("equipment_id", "status", recent.alias("recent")).agg(F.min("timestamp").alias("timestamp")).drop("recent"))


def machine_states(runs: DataFrame) -> DataFrame:
    """Each machine's status, since when it holds and when it was last seen, out of ``latest_runs``."""
    spells = runs.groupBy("equipment_id", "status").agg(F.min("timestamp").alias("status_since"), F.max("timestamp").alias("last_seen"))
    return (spells.groupBy("equipment_id").agg(F.max(F.struct("last_seen", "status", "status_since")).alias("s"))
            .select("equipment_id", "s.status", "s.status_since", "s.last_seen"))
