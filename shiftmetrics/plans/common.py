"""Shared pieces of the job layer: default parameters and store handling.

A job is a function ``(spark, data_dir, **params) -> DataFrame``. It reads
the landed tables under ``data_dir``, composes operators lazily and returns
the result; jobs with side effects (quarantine, audit log, table rewrite)
write them into a ``TableStore`` before returning.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shiftmetrics.session import lasting_dir, new_run_dir
from shiftmetrics.sinks.store import TableStore
from shiftmetrics.sources.tables import read_table

# Default reporting window: the newest quarter of the history and its last day.
AS_OF = "2025-06-30"
RANGE_START = "2025-04-01"
RANGE_END = "2025-06-30"
# Default trend chart month.
TREND_START = "2025-05-01"
TREND_END = "2025-05-31"
# Default span of the weather calendar.
WEATHER_START = "2023-01-01"
WEATHER_END = "2025-06-30"
# Days of KPI history used to train the forecast.
HISTORY_DAYS = 90


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` as earlier jobs left it in the lasting store, else as landed in ``data_dir``."""
    root = lasting_dir(spark, data_dir)
    if root:
        return TableStore(spark, root, fallback=data_dir).read(name)
    return read_table(spark, data_dir, name)


def store_for(spark: SparkSession, data_dir: str, job: str,
              store: TableStore | None = None) -> TableStore:
    """The given store, else the lasting one of ``data_dir``, else a fresh one for this run.

    Tables that the store lacks are read from ``data_dir``.
    """
    if store is not None:
        return store
    return TableStore(spark, lasting_dir(spark, data_dir) or new_run_dir(spark, job), fallback=data_dir)


def source_id(data_dir: str) -> str:
    """Names the load that holds a job's findings about the tables of ``data_dir``."""
    return "of-" + hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]
