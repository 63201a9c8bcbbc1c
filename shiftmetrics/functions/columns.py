"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rain labels. The rebuild labels the unrounded observation, the date-range
# refresh labels the rounded, zero-filled figure; the thresholds are the same.
HEAVY_RAIN_MM = 10.0
REBUILD_RAIN_LABELS = ("Heavy Rain", "Light Rain", "Clear")
RANGE_RAIN_LABELS = ("High Rain", "Low Rain", "No Rain")

# Status text that counts a reading as working; compared exactly.
ACTIVE_STATUS = "active"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so averages, comparisons and null checks treat it as missing."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def positive(c: str | Column) -> Column:
    """True where the value is above 0; NULL and NaN never qualify."""
    c = col_(c)
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))


def clamp_non_negative(c: str | Column) -> Column:
    """Missing, NaN and negative values become 0; others stay."""
    c = nan_to_null(c)
    return F.when(c > 0, c).otherwise(F.lit(0.0))


def is_active(status: str | Column) -> Column:
    """1 for a reading whose status is exactly 'active', else 0 (NULL included)."""
    return F.when(col_(status) == ACTIVE_STATUS, 1).otherwise(0)


# White space around texts that people and machines typed.
WHITE_SPACE = " \t\n\r\f\v"


def machine_id(text: str | Column) -> Column:
    """A machine id in one spelling: upper case, no white space around it."""
    return F.upper(F.btrim(col_(text), F.lit(WHITE_SPACE)))


def one_spelling(text: str | Column) -> Column:
    """A status as ``Active``, whatever its case and the white space around it; blank is NULL."""
    t = F.btrim(col_(text), F.lit(WHITE_SPACE))
    return F.when(t != "", F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, F.lit(2), F.length(t)))))


def plain_status(text: str | Column) -> Column:
    """A reading's status in lower case, without white space around it."""
    return F.lower(F.btrim(col_(text), F.lit(WHITE_SPACE)))


def share_pct(flag: Column) -> Column:
    """Percentage of rows where the 0/1 ``flag`` is 1."""
    return F.avg(flag) * F.lit(100.0)


def strict_bool(text: str | Column) -> Column:
    """'True' -> true, 'False' -> false, anything else (case, 'yes', '', NULL) -> NULL."""
    t = col_(text)
    return (F.when(t == "True", F.lit(True))
            .when(t == "False", F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def rain_label(mm: str | Column, labels: tuple[str, str, str]) -> Column:
    """Heavy above 10 mm, light above 0, otherwise dry; NULL rain is dry."""
    heavy, light, dry = labels
    m = col_(mm)
    return (F.when(m > HEAVY_RAIN_MM, F.lit(heavy))
            .when(m > 0, F.lit(light))
            .otherwise(F.lit(dry)))


def round1(c: str | Column) -> Column:
    """One decimal, halves away from zero as the value is written in decimal.

    Going through DECIMAL(38, 10) makes 0.15 round to 0.2 although the double
    0.15 lies slightly below 0.15.
    """
    return F.round(col_(c).cast("decimal(38,10)"), 1).cast("double")


def weekday_monday0(d: str | Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(col_(d))


def month_start(d: str | Column) -> Column:
    """First day of the calendar month of ``d`` as a DATE."""
    return F.trunc(col_(d), "month")


def calendar_day(ts: str | Column) -> Column:
    return F.to_date(col_(ts))
