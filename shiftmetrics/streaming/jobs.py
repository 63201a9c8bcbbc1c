"""Structured Streaming jobs that keep daily and hourly aggregates and ingest tables current.

Sources are Parquet folders read with ``readStream``. Every job keeps its
progress in a checkpoint folder, so a restart resumes where it stopped.

Each micro-batch is aggregated on its own and its sums and counts are written
under the batch's id; a re-executed batch overwrites its own. At the end of a run they
are added up per key and written to a table that other jobs read. So a row counts
whenever it arrives, however late.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftmetrics.operators.equipment import fleet_from_sums, latest_runs, machine_states, reading_sums, status_readings
from shiftmetrics.operators.mines import with_mine
from shiftmetrics.operators.production import positive_logs, production_from_sums, production_sums
from shiftmetrics.plans.common import read, store_for
from shiftmetrics.session import lasting_dir, new_run_dir
from shiftmetrics.sinks.store import TableStore
from shiftmetrics.sources.dump import parse_inserts
from shiftmetrics.sources.sensor_csv import parse_sensor_csv, readings_for_table
from shiftmetrics.sources.tables import empty_table, schema_of


@dataclass(frozen=True)
class StreamSettings:
    """Where a streaming job keeps its output and progress, and how it paces input."""
    output_dir: str
    checkpoint_dir: str
    files_per_trigger: int | None = None
    available_now: bool = True


def default_settings(spark: SparkSession, data_dir: str, job: str) -> StreamSettings:
    """Lasting folders, where the session names a store, so that the next call resumes."""
    lasting = lasting_dir(spark, data_dir)
    base = f"{lasting}/streams/{job}" if lasting else new_run_dir(spark, job)
    return StreamSettings(output_dir=f"{base}/output", checkpoint_dir=f"{base}/checkpoint")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def source_path(spark: SparkSession, root: str, name: str) -> str:
    """The folder ``root/name`` when it exists, otherwise exactly the file ``name.parquet``."""
    p, fs = _fs(spark, f"{root.rstrip('/')}/{name}")
    if fs.exists(p):
        return p.toString()
    # A brace glob matches exactly this one file; a plain file path is not a stream source.
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_stream(spark: SparkSession, path: str, schema: StructType,
                settings: StreamSettings) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if settings.files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", settings.files_per_trigger)
    return reader.parquet(path)


def _run(query_df: DataFrame, settings: StreamSettings, sink) -> None:
    writer = (query_df.writeStream.outputMode("append")
              .option("checkpointLocation", settings.checkpoint_dir)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if settings.available_now else writer.trigger(
        processingTime="1 minute")
    query = writer.start()
    if settings.available_now:
        query.awaitTermination()


def _batches(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Rows written by all batches so far, with the columns of ``like``."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return like.limit(0)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def _result_store(spark: SparkSession, data_dir: str, settings: StreamSettings, store: TableStore | None) -> TableStore:
    """Where a stream's table goes: the given store, else the lasting one, else beside its progress."""
    return store or TableStore(spark, lasting_dir(spark, data_dir) or settings.output_dir)


def _summed(spark: SparkSession, data_dir: str, source: str, target: str, partial: Callable[[DataFrame], DataFrame],
            finished: Callable[[DataFrame], DataFrame], settings: StreamSettings, store: TableStore | None) -> DataFrame:
    """Stream ``source``, keep ``partial`` sums of each batch, and write the rows that follow from them to ``target``.

    A run that has taken all that arrived merges the sums of its batches into one row per key.
    """
    kept, sums = TableStore(spark, settings.output_dir), f"{target}_sums"
    fields = schema_of(sums).fieldNames()
    keys = [f for f in fields if f in ("date", "equipment_id", "window_start")]

    def write(batch: DataFrame, batch_id: int) -> None:
        kept.append(sums, partial(batch), load_id=f"batch-{batch_id}")

    _run(read_stream(spark, source_path(spark, data_dir, source), schema_of(source), settings), settings, write)
    merged = kept.read(sums).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in fields if c not in keys])
    if not settings.available_now:
        return finished(merged)
    # The query has ended, so none of its batches will be written again under its old id.
    if len(kept.loads(sums)) > 1:
        kept.replace(sums, merged)
        merged = kept.read(sums)
    results = _result_store(spark, data_dir, settings, store)
    results.replace(target, finished(merged), sort_by=keys[-1:])
    return results.read(target)


# -- aggregates ---------------------------------------------------------------

# The final state of the per-day fleet stream, as SQL over the whole table.
STREAM_FLEET_DAILY_SQL = """
SELECT CAST("timestamp" AS DATE) AS date, count(*) AS readings,
       avg(CASE WHEN status = 'active' THEN 1 ELSE 0 END) * 100.0 AS utilization,
       avg(CASE WHEN isnan(fuel_consumption) THEN NULL ELSE fuel_consumption END) AS avg_fuel
FROM equipment_sensors GROUP BY 1"""

# The final state of the hourly per-machine stream.
STREAM_EQUIPMENT_HOURLY_SQL = """
SELECT equipment_id, date_trunc('hour', "timestamp") AS window_start, count(*) AS readings,
       count(*) FILTER (WHERE status = 'active') AS active_readings,
       avg(CASE WHEN isnan(fuel_consumption) THEN NULL ELSE fuel_consumption END) AS avg_fuel
FROM equipment_sensors WHERE equipment_id IS NOT NULL GROUP BY 1, 2"""

# The final state of the per-day production stream.
STREAM_PRODUCTION_DAILY_SQL = """
SELECT date, sum(tons_extracted) AS total_production_daily,
       avg(CASE WHEN isnan(quality_grade) THEN NULL ELSE quality_grade END)
           AS average_quality_grade, count(*) AS shifts_count
FROM production_logs WHERE tons_extracted > 0 AND NOT isnan(tons_extracted) GROUP BY date"""


def stream_fleet_daily(spark: SparkSession, data_dir: str, settings: StreamSettings | None = None,
                       store: TableStore | None = None) -> DataFrame:
    """Per-day fleet utilization and mean fuel, kept current in ``fleet_daily`` as readings stream in.

    The final rows equal the batch ``fleet_daily_pooled``.
    """
    return _summed(spark, data_dir, "equipment_sensors", "fleet_daily",
                   lambda rows: rows.groupBy(F.to_date("timestamp").alias("date")).agg(*reading_sums()), fleet_from_sums,
                   settings or default_settings(spark, data_dir, "fleet_daily"), store)


def stream_equipment_hourly(spark: SparkSession, data_dir: str, settings: StreamSettings | None = None,
                            store: TableStore | None = None) -> DataFrame:
    """Per machine and clock hour: readings, active readings and mean fuel, kept current in ``equipment_hourly``."""
    hour = F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz").alias("window_start")
    return _summed(spark, data_dir, "equipment_sensors", "equipment_hourly",
                   lambda rows: rows.where(F.col("equipment_id").isNotNull()).groupBy("equipment_id", hour).agg(*reading_sums()),
                   lambda sums: sums.select("equipment_id", "window_start", "readings", "active_readings",
                                            F.try_divide("fuel_sum", "fuel_n").alias("avg_fuel")),
                   settings or default_settings(spark, data_dir, "equipment_hourly"), store)


def stream_production_daily(spark: SparkSession, data_dir: str, settings: StreamSettings | None = None,
                            store: TableStore | None = None) -> DataFrame:
    """Per-day positive production kept current in ``production_daily`` as log rows stream in.

    Corrections and backfills are further rows and simply add to their day.
    The final rows equal the batch ``daily_production_positive``.
    """
    return _summed(spark, data_dir, "production_logs", "production_daily",
                   lambda rows: positive_logs(rows).groupBy("date").agg(*production_sums()), production_from_sums,
                   settings or default_settings(spark, data_dir, "production_daily"), store)


# -- machine states -----------------------------------------------------------

# The final state of every machine, over all its readings.
STREAM_MACHINE_STATE_SQL = r"""
WITH r AS (
  SELECT DISTINCT upper(regexp_replace(equipment_id, '^\s+|\s+$', '', 'g')) AS machine, "timestamp" AS seen_at,
         lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status
  FROM equipment_sensors WHERE equipment_id IS NOT NULL AND regexp_matches(status, '\S')),
n AS (SELECT *, row_number() OVER (PARTITION BY machine ORDER BY seen_at DESC, status DESC) AS turn FROM r),
s AS (
  SELECT l.machine, l.status, l.seen_at AS last_seen, min(n.seen_at) AS status_since
  FROM n l JOIN n ON n.machine = l.machine
  LEFT JOIN (SELECT n.machine, min(n.turn) AS turn FROM n JOIN n l ON l.machine = n.machine AND l.turn = 1 AND l.status <> n.status
             GROUP BY n.machine) o ON o.machine = l.machine
  WHERE l.turn = 1 AND (o.turn IS NULL OR n.turn < o.turn) GROUP BY ALL),
a AS (
  SELECT s.machine, a.mine_id, row_number() OVER (PARTITION BY s.machine ORDER BY valid_from DESC, assignment_id DESC) AS turn
  FROM s JOIN equipment_assignments a
    ON upper(regexp_replace(equipment_id, '^\s+|\s+$', '', 'g')) = s.machine AND valid_from <= CAST(last_seen AS DATE))
SELECT s.machine AS equipment_id, status, status_since, last_seen, mine_id
FROM s LEFT JOIN a ON a.machine = s.machine AND a.turn = 1"""


def stream_machine_state(spark: SparkSession, data_dir: str, settings: StreamSettings | None = None,
                         store: TableStore | None = None) -> DataFrame:
    """Each machine's status, since when it holds, and its mine, kept current in ``machine_states``.

    Readings take their place by time, whenever they arrive. Between batches only those that the current
    state depends on are kept; a batch that is run again adds nothing to them.
    """
    settings = settings or default_settings(spark, data_dir, "machine_states")
    kept, results = TableStore(spark, settings.output_dir), _result_store(spark, data_dir, settings, store)

    def write(batch: DataFrame, batch_id: int) -> None:
        kept.replace("machine_latest_runs", latest_runs(status_readings(batch).unionByName(kept.read("machine_latest_runs"))))
        states = machine_states(kept.read("machine_latest_runs"))
        placed = with_mine(states.select("*", F.col("equipment_id").alias("machine"), F.to_date("last_seen").alias("date")),
                           read(spark, data_dir, "equipment_assignments"))
        results.replace("machine_states", placed)

    _run(read_stream(spark, source_path(spark, data_dir, "equipment_sensors"), schema_of("equipment_sensors"), settings), settings, write)
    return results.read("machine_states")


# -- ingest -------------------------------------------------------------------

def _ingested(spark: SparkSession, data_dir: str, source: str, target: str, quarantine: str,
              parse: Callable, shaped: Callable[[DataFrame], DataFrame],
              settings: StreamSettings, store: TableStore) -> DataFrame:
    """Parse each batch of landed lines and append its rows to ``target``; returns all rows so far."""
    stream = hashlib.md5(settings.checkpoint_dir.encode()).hexdigest()[:12]

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{settings.output_dir}/rows/batch_id={batch_id}"
        rows, rejects = parse(batch)
        rows.write.mode("overwrite").parquet(path)
        store.append(quarantine, rejects, load_id=f"stream-{stream}-{batch_id}")
        store.append(target, shaped(spark.read.schema(rows.schema).parquet(path)), load_id=f"stream-{stream}-{batch_id}")

    _run(read_stream(spark, source_path(spark, data_dir, source), schema_of(source), settings), settings, write)
    return _batches(spark, f"{settings.output_dir}/rows", parse(empty_table(spark, source))[0])


def stream_dump_ingest(spark: SparkSession, data_dir: str, settings: StreamSettings | None = None,
                       store: TableStore | None = None) -> DataFrame:
    """Append production rows of SQL dumps to ``production_logs`` as files land.

    Each landed file of lines is one unit; the rows equal the batch
    ``ingest_dump_production`` whatever the arrival order.
    """
    return _ingested(spark, data_dir, "insert_dump_lines", "production_logs", "dump_quarantine",
                     lambda lines: parse_inserts(lines, "production_logs"), lambda rows: rows.drop("line_id"),
                     settings or default_settings(spark, data_dir, "stream_dump_ingest"),
                     store_for(spark, data_dir, "stream_dump_ingest", store))


def stream_sensor_csv_ingest(spark: SparkSession, data_dir: str, settings: StreamSettings | None = None,
                             store: TableStore | None = None) -> DataFrame:
    """Append readings of sensor CSV files to ``equipment_sensors`` as files land.

    A landed Parquet file of lines holds whole CSV files, so every
    micro-batch carries the headers of the records it parses.
    """
    return _ingested(spark, data_dir, "sensor_csv_lines", "equipment_sensors", "sensor_csv_quarantine",
                     parse_sensor_csv, readings_for_table,
                     settings or default_settings(spark, data_dir, "stream_sensor_csv_ingest"),
                     store_for(spark, data_dir, "stream_sensor_csv_ingest", store))
