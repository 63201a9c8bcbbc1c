"""Aggregations over shift production logs.

Logs are reduced to one row per key before anything else touches them
(partial aggregation runs map-side, so a mine or date holding a large share
of the rows costs one small partial per task, never one huge task). Only the
reduced rows are joined, windowed or ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.functions.columns import (
    clamp_non_negative,
    month_start,
    nan_to_null,
    one_spelling,
    positive,
)


def clean_logs(logs: DataFrame) -> DataFrame:
    """NaN tonnage and grade become NULL; every row is kept."""
    return (logs
            .withColumn("tons_extracted", nan_to_null("tons_extracted"))
            .withColumn("quality_grade", nan_to_null("quality_grade")))


def positive_logs(logs: DataFrame) -> DataFrame:
    """Rows with tonnage strictly above 0 (NULL and NaN never), grade NaN made NULL."""
    return clean_logs(logs.where(positive("tons_extracted")))


def daily_production_positive(logs: DataFrame) -> DataFrame:
    """Per date over positive rows: tonnage sum, mean grade, counted rows."""
    return (positive_logs(logs)
            .groupBy("date")
            .agg(F.sum("tons_extracted").alias("total_production_daily"),
                 F.avg("quality_grade").alias("average_quality_grade"),
                 F.count(F.lit(1)).alias("shifts_count")))


def production_sums() -> list:
    """Sums that the daily output and grade of positive rows follow from; those of several sets add up."""
    return [F.sum("tons_extracted").alias("tons"), F.sum("quality_grade").alias("grade_sum"),
            F.count("quality_grade").alias("grade_n"), F.count(F.lit(1)).alias("shifts")]


def production_from_sums(sums: DataFrame) -> DataFrame:
    """``daily_production_positive`` out of any number of ``production_sums`` per date."""
    total = sums.groupBy("date").agg(*[F.sum(c).alias(c) for c in ("tons", "grade_sum", "grade_n", "shifts")])
    return total.select("date", F.col("tons").alias("total_production_daily"),
                        F.try_divide("grade_sum", "grade_n").alias("average_quality_grade"), F.col("shifts").alias("shifts_count"))


def daily_production_clamped(logs: DataFrame) -> DataFrame:
    """Per date over all rows, bad tonnage counted as 0; grade averaged over every row."""
    return (clean_logs(logs)
            .groupBy("date")
            .agg(F.sum(clamp_non_negative("tons_extracted")).alias("total_production_daily"),
                 F.avg("quality_grade").alias("average_quality_grade"),
                 F.count(F.lit(1)).alias("log_rows")))


def mine_daily_production(logs: DataFrame) -> DataFrame:
    """Per (mine, date) over positive rows, unknown mine ids included."""
    return (positive_logs(logs)
            .groupBy("mine_id", "date")
            .agg(F.sum("tons_extracted").alias("total_production"),
                 F.avg("quality_grade").alias("average_quality_grade"),
                 F.count(F.lit(1)).alias("shifts")))


def monthly_production_summary(logs: DataFrame) -> DataFrame:
    """Per calendar month over positive rows.

    Distinct mines and days are counted from a (month, mine, date) partial
    aggregate, so the distinct step shuffles reduced rows, not raw logs.
    """
    per_mine_day = (positive_logs(logs)
                    .groupBy(month_start("date").alias("month"), "mine_id", "date")
                    .agg(F.sum("tons_extracted").alias("tons"),
                         F.sum("quality_grade").alias("grade_sum"),
                         F.count("quality_grade").alias("grade_n"),
                         F.count(F.lit(1)).alias("rows")))
    return (per_mine_day
            .groupBy("month")
            .agg(F.sum("tons").alias("total_production"),
                 (F.sum("grade_sum") / F.sum("grade_n")).alias("average_quality_grade"),
                 F.sum("rows").alias("log_rows"),
                 F.countDistinct("mine_id").alias("mines_reporting"),
                 F.countDistinct("date").alias("production_days")))


def shift_comparison(logs: DataFrame) -> DataFrame:
    """Per (mine, shift text as stored) over positive rows."""
    return (positive_logs(logs)
            .groupBy("mine_id", "shift")
            .agg(F.count(F.lit(1)).alias("log_rows"),
                 F.sum("tons_extracted").alias("total_production"),
                 F.avg("quality_grade").alias("average_quality_grade"))
            .select("mine_id", "shift", "log_rows", "total_production",
                    (F.col("total_production") / F.col("log_rows")).alias("avg_tons"),
                    "average_quality_grade"))


def mine_rank_by_month(logs: DataFrame) -> DataFrame:
    """Rank mines inside each month by positive tonnage; ties share a rank.

    The window runs over one row per (month, mine), partitioned by month.
    """
    totals = (positive_logs(logs)
              .groupBy(month_start("date").alias("month"), "mine_id")
              .agg(F.sum("tons_extracted").alias("total_production")))
    w = Window.partitionBy("month").orderBy(F.col("total_production").desc())
    return totals.withColumn("production_rank", F.rank().over(w).cast("int"))


def month_to_date_production(daily: DataFrame) -> DataFrame:
    """Running month-to-date total over a one-row-per-date table."""
    w = (Window.partitionBy(month_start("date")).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("date", "total_production_daily",
                        F.sum("total_production_daily").over(w).alias("month_to_date"))


def rolling_calendar_total(daily: DataFrame, days: int = 30) -> DataFrame:
    """Total of the trailing ``days`` calendar days (this day included).

    Each daily row is fanned out to the ``days`` dates it contributes to and
    re-aggregated by target date: a fixed 30x fan-out of an already reduced,
    one-row-per-date table, with no single-partition window.
    """
    contrib = daily.select(
        F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("target"),
        F.col("total_production_daily").alias("v"))
    window_totals = (contrib.groupBy("target")
                     .agg(F.sum("v").alias("rolling_total"),
                          F.count(F.lit(1)).alias("producing_days")))
    return (daily.select("date", "total_production_daily")
            .join(window_totals, daily["date"] == window_totals["target"], "inner")
            .select("date", "total_production_daily",
                    F.col("rolling_total").alias(f"rolling_{days}_day_total"),
                    "producing_days"))


# Reasons a production row is rejected or clamped, in the order they are tested.
INVALID_REASONS = ("tons_missing", "tons_not_positive", "grade_out_of_range")


def production_invalid_rows(logs: DataFrame) -> DataFrame:
    """Rows that the KPI jobs reject or clamp, with the first reason that applies."""
    tons, grade = F.col("tons_extracted"), F.col("quality_grade")
    reason = (F.when(tons.isNull() | F.isnan(tons), F.lit(INVALID_REASONS[0]))
              .when(tons <= 0, F.lit(INVALID_REASONS[1]))
              .when(grade.isNotNull() & ~F.isnan(grade) & ((grade < 0) | (grade > 10)),
                    F.lit(INVALID_REASONS[2])))
    return (logs.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("date", "mine_id", "shift", "tons_extracted", "quality_grade", "reason"))


def duplicate_log_keys(logs: DataFrame) -> DataFrame:
    """(date, mine, shift) keys reported more than once.

    Whole rows are first grouped (grouping treats NULL = NULL and NaN = NaN),
    then rolled up to the key, so a hot key is reduced map-side twice.
    """
    whole = (logs.groupBy("date", "mine_id", "shift", "tons_extracted", "quality_grade")
             .agg(F.count(F.lit(1)).alias("copies")))
    return (whole.groupBy("date", "mine_id", "shift")
            .agg(F.sum("copies").alias("log_rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.countDistinct(nan_to_null("tons_extracted")).alias("tons_values"))
            .where(F.col("log_rows") >= 2))


def unknown_mine_logs(logs: DataFrame, mines: DataFrame) -> DataFrame:
    """Mine ids used by logs but absent from the mine dimension.

    Logs are reduced to one row per mine id before the anti-join, so the join
    sees two key-sized inputs.
    """
    per_mine = (clean_logs(logs).groupBy("mine_id")
                .agg(F.count(F.lit(1)).alias("log_rows"),
                     F.coalesce(F.sum(F.when(F.col("tons_extracted") > 0, F.col("tons_extracted"))),
                                F.lit(0.0)).alias("positive_tons"),
                     F.min("date").alias("first_date"),
                     F.max("date").alias("last_date")))
    known = mines.select("mine_id").where(F.col("mine_id").isNotNull()).distinct()
    return per_mine.join(known, "mine_id", "left_anti")


def mine_performance(logs: DataFrame, mines: DataFrame) -> DataFrame:
    """Positive logs joined to mines, grouped by (mine_id, mine_name, mine_code).

    Logs are reduced to one row per mine id first. Each mine row still counts
    once per matching log row: a mine row stored k times multiplies its
    mine's figures by k, which the reduced join reproduces with the row
    multiplicity ``k``.
    """
    per_mine = (positive_logs(logs).groupBy("mine_id")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum("tons_extracted").alias("tons"),
                     F.sum("quality_grade").alias("grade_sum"),
                     F.count("quality_grade").alias("grade_n")))
    mine_rows = (mines.groupBy("mine_id", "mine_name", "mine_code")
                 .agg(F.count(F.lit(1)).alias("k")))
    joined = per_mine.join(mine_rows, "mine_id", "inner")
    return (joined.groupBy("mine_id", "mine_name", "mine_code")
            .agg(F.sum(F.col("n") * F.col("k")).alias("total_records"),
                 F.sum(F.col("tons") * F.col("k")).alias("total_production"),
                 (F.sum(F.col("grade_sum") * F.col("k")) / F.sum(F.col("grade_n") * F.col("k")))
                 .alias("average_quality_grade"))
            .select("mine_id",
                    F.concat(F.col("mine_name"), F.lit(" ("), F.col("mine_code"), F.lit(")"))
                    .alias("mine_name_with_code"),
                    "average_quality_grade", "total_records", "total_production"))


def approx_mine_tonnage_median(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median positive tonnage per mine from a mergeable quantile sketch."""
    return (positive_logs(logs).groupBy("mine_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("tons_extracted", 0.5, accuracy).alias("median_tons")))


def mine_status_current(versions: DataFrame) -> DataFrame:
    """Newest version of each mine, however late it arrived, with its status in one spelling."""
    columns = ("mine_code", "mine_name", "location", "operational_status")
    newest = versions.groupBy("mine_id").agg(F.max(F.struct("recorded_at", "version_id", *columns)).alias("v"))
    return newest.select("mine_id", "v.mine_code", "v.mine_name", "v.location",
                         one_spelling("v.operational_status").alias("operational_status"), "v.recorded_at")


def usual_tonnage(logs: DataFrame) -> DataFrame:
    """Exact median of each mine's positive tonnages, the lower one of two; ``mine_id, usual_tons``.

    Rows are counted per whole ton first, which tells the ton that holds the median. Only
    the values within that ton are then put in order, so no mine's rows are sorted in one task.
    """
    tons = positive_logs(logs).select("mine_id", F.floor("tons_extracted").alias("ton"), "tons_extracted")

    def reached(counts: DataFrame, value: str, middle: Column) -> DataFrame:
        """The smallest ``value`` of each mine up to which at least ``middle`` rows are counted."""
        upto = Window.partitionBy("mine_id").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return counts.withColumn("upto", F.sum("n").over(upto)).where(F.col("upto") >= middle).groupBy("mine_id")

    per_ton = tons.groupBy("mine_id", "ton").agg(F.count("*").alias("n"))
    rows = F.sum("n").over(Window.partitionBy("mine_id"))
    # The median's rank within its ton is its rank among all rows less the rows of smaller tons.
    holding = (reached(per_ton.withColumn("middle", F.ceil(rows / 2)), "ton", F.col("middle"))
               .agg(F.min_by(F.struct("ton", (F.col("middle") - F.col("upto") + F.col("n")).alias("rank")), "ton").alias("m"))
               .select("mine_id", "m.ton", "m.rank"))
    values = (tons.join(holding, ["mine_id", "ton"]).groupBy("mine_id", "rank", "tons_extracted").agg(F.count("*").alias("n")))
    return reached(values, "tons_extracted", F.col("rank")).agg(F.min("tons_extracted").alias("usual_tons"))


def tonnage_outliers(logs: DataFrame, times: float = 10.0) -> DataFrame:
    """Positive rows of more than ``times`` their mine's usual tonnage, with their share of the day's output."""
    counted = logs.where(positive("tons_extracted"))
    days = counted.groupBy("date").agg(F.sum("tons_extracted").alias("day_tons"))
    return (counted.join(usual_tonnage(logs), "mine_id").where(F.col("tons_extracted") > times * F.col("usual_tons"))
            .join(days, "date")
            .select("date", "mine_id", "shift", "tons_extracted", "usual_tons", (F.col("tons_extracted") / F.col("day_tons")).alias("share_of_day")))
