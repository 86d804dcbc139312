"""Session settings and the shared work folder used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: all times are UTC, timestamps are written as
# INT64 microseconds (so Parquet min/max statistics serve time predicates),
# adaptive execution may coalesce small shuffles and split skewed ones, and the
# last of several equal keys in a JSON object counts.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "skylag", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, "spark.ui.enabled": "false", **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the session-level settings the jobs need to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stores and job outputs.

    The cluster names it in ``spark.checkpoint.dir``.  Only when that is unset
    (a local session, as in tests) a private folder is created and registered
    as the checkpoint directory for this session; a cluster must name one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            configured = os.path.dirname(current.rstrip("/"))
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="skylag-work-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Operators that run Python on executors (``mapInPandas``, pandas UDFs,
    stateful stream functions) refer to functions of this package; when the
    package is not installed on the executors, a zip of it is distributed
    with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_skylag_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="skylag-lib-"), "skylag.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._skylag_shipped = True
