"""Spark session defaults and the shared folders jobs write to.

Every job runs on the session it is given. ``build_session`` is a convenience
for local runs and tests; on a cluster the session comes from the launcher and
only the settings below matter:

* adaptive execution, so shuffle partition counts, join strategies and skewed
  partitions are re-planned from runtime sizes;
* session time zone UTC, because sensor timestamps carry no zone and dates are
  calendar days;
* ``spark.checkpoint.dir``: the shared folder that holds checkpoints, stream
  state and (unless ``spark.shiftmetrics.store.dir`` names another) the tables
  the jobs write.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_DIR_CONF = "spark.shiftmetrics.store.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "shiftmetrics",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is read,
    never replaced. Only a local session without one gets a fresh folder of its
    own, which is what tests use.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor shares")
        configured = tempfile.mkdtemp(prefix="shiftmetrics-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs.

    ``spark.shiftmetrics.store.dir`` wins when set; otherwise a folder next to
    the checkpoints in the shared checkpoint location.
    """
    configured = spark.conf.get(STORE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = ensure_checkpoint_dir(spark).rstrip("/")
    # getCheckpointDir appends a per-application folder; keep tables beside it.
    return base.rsplit("/", 1)[0] + "/shiftmetrics-store"


def lasting_dir(spark: SparkSession, data_dir: str) -> str | None:
    """The folder that all jobs over ``data_dir`` share, if ``spark.shiftmetrics.store.dir`` is set.

    Tables, models and stream progress in it outlive a run.
    """
    configured = spark.conf.get(STORE_DIR_CONF, None)
    if not configured:
        return None
    data_dir = data_dir.rstrip("/")
    digest = hashlib.md5(data_dir.encode()).hexdigest()[:8]
    return f"{configured.rstrip('/')}/{data_dir.rsplit('/', 1)[-1]}-{digest}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared store root."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
