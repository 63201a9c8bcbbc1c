"""Data-quality rules over a daily KPI table.

Each rule is a filter; the report counts all four in one pass (one
aggregation with four conditional counts), then unpivots the counts into one
message per failing rule. Validation is advisory: jobs log the report and
still write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics.functions.columns import nan_to_null

# (rule number, message template). The messages are fixed texts that audit
# readers search for; N is replaced by the count of offending rows.
RULE_MESSAGES = (
    (1, "Found {} days with negative production"),
    (2, "Found {} days with invalid equipment utilization"),
    (3, "Found {} days with missing weather data"),
    (4, "Found {} days with invalid quality grades"),
)


def _flag(c: Column) -> Column:
    """A rule condition where NULL (and NaN, made NULL) does not offend."""
    return F.coalesce(c, F.lit(False))


def negative_production(kpis: DataFrame) -> Column:
    return _flag(nan_to_null("total_production_daily") < 0)


def utilization_out_of_range(kpis: DataFrame) -> Column:
    u = nan_to_null("equipment_utilization")
    return _flag((u < 0) | (u > 100))


def missing_weather(kpis: DataFrame) -> Column:
    return nan_to_null("rainfall_mm").isNull()


def quality_out_of_range(kpis: DataFrame) -> Column:
    g = nan_to_null("average_quality_grade")
    return _flag((g < 0) | (g > 10))


RULES = (negative_production, utilization_out_of_range, missing_weather, quality_out_of_range)


def check_rule(kpis: DataFrame, rule: int) -> DataFrame:
    """Rows of ``kpis`` that break rule ``rule`` (1-4), as stored."""
    return kpis.where(RULES[rule - 1](kpis))


def validation_report(kpis: DataFrame) -> DataFrame:
    """One row per failing rule, in rule order: (rule, violations, message)."""
    counts = kpis.agg(*[F.count(F.when(r(kpis), 1)).alias(f"r{i}")
                        for i, r in enumerate(RULES, start=1)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("rule"), F.col(f"r{i}").alias("violations"),
                 F.lit(template).alias("template"))
        for i, template in RULE_MESSAGES])).alias("s"))
    return (stacked.select("s.rule", "s.violations",
                           F.replace(F.col("s.template"), F.lit("{}"),
                                     F.col("s.violations").cast("string")).alias("message"))
            .where(F.col("violations") > 0))


def validation_log_entry(report: DataFrame, logged_at: Column | None = None) -> DataFrame:
    """The audit record for a failed validation: count and messages joined in rule order.

    No row when the report is empty (the table is valid).
    """
    logged_at = logged_at if logged_at is not None else F.localtimestamp()
    collected = report.agg(
        F.count(F.lit(1)).cast("int").alias("rules_failed"),
        F.sort_array(F.collect_list(F.struct("rule", "message"))).alias("msgs"))
    return (collected.where(F.col("rules_failed") > 0)
            .select(logged_at.cast("timestamp_ntz").alias("logged_at"), "rules_failed",
                    F.array_join(F.transform("msgs", lambda m: m["message"]), "; ")
                    .alias("message")))
