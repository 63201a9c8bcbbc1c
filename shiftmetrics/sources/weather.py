"""Landed daily-weather responses: flattening and rejects.

Each landed response is JSON text holding three arrays aligned by position
(``daily.time``, ``daily.temperature_2m_mean``, ``daily.precipitation_sum``).
The body is parsed once into Spark's VARIANT type; arrays are read from it
with ``try_variant_get`` so a malformed body yields NULLs instead of failing
the job, and the arrays are exploded by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAILY_ARRAYS = ("time", "temperature_2m_mean", "precipitation_sum")

# Reasons a response yields no daily figures, in the order they are tested.
REJECT_REASONS = ("empty", "invalid_json", "error", "no_daily")


def _parsed(payloads: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    v = F.try_parse_json("body")
    return payloads.select(
        *keys, "payload_id", "fetched_at", "request_date", "body",
        v.alias("v"),
        F.try_variant_get(v, "$.daily.time", "array<string>").alias("times"),
        F.try_variant_get(v, "$.daily.temperature_2m_mean", "array<variant>").alias("temps"),
        F.try_variant_get(v, "$.daily.precipitation_sum", "array<variant>").alias("rains"))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _usable(p: DataFrame) -> Column:
    return (_is_object(F.col("v")) & F.col("times").isNotNull()
            & F.col("temps").isNotNull() & F.col("rains").isNotNull())


def _element_double(arr: str, pos: Column) -> Column:
    # Positions count from 0; element_at counts from 1 and try_ returns NULL past the end.
    return F.try_variant_get(F.try_element_at(F.col(arr), pos + 1), "$", "double")


def weather_json_flatten(payloads: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (payload, position of ``daily.time``) for usable responses; ``keys`` are carried along."""
    p = _parsed(payloads, keys)
    usable = p.where(_usable(p) & ~F.coalesce(
        F.try_variant_get("v", "$.error", "boolean"), F.lit(False)))
    exploded = usable.select(*keys, "payload_id", "fetched_at", "temps", "rains",
                             F.posexplode("times").alias("position", "time_text"))
    return exploded.select(
        *keys, "payload_id", F.col("position").cast("int").alias("position"), "fetched_at",
        F.try_to_date("time_text").alias("date"),
        _element_double("temps", F.col("position")).alias("temperature_mean"),
        _element_double("rains", F.col("position")).alias("precipitation_sum"))


def weather_payload_rejects(payloads: DataFrame) -> DataFrame:
    """Responses that yield no daily figures, with the first reason that applies."""
    p = _parsed(payloads)
    reason = (F.when(~F.col("body").rlike(r"\S"), F.lit(REJECT_REASONS[0]))
              .when(F.col("v").isNull(), F.lit(REJECT_REASONS[1]))
              .when(F.coalesce(F.try_variant_get("v", "$.error", "boolean"), F.lit(False)),
                    F.lit(REJECT_REASONS[2]))
              .when(~_usable(p), F.lit(REJECT_REASONS[3])))
    return (p.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("payload_id", "fetched_at", "request_date", "reason"))
