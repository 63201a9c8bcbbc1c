"""Tables that an operator writes once and reads several times.

They lie in the shared folder of the session, so a lost executor costs no
recomputation and every later read sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftmetrics.session import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the written rows."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
