"""Spark session settings and the shared storage folder used by jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on: wall-clock timestamps are
# handled in UTC, and adaptive execution re-plans joins and coalesces shuffles.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


# Spark reads files, and feeds Python, in batches of thousands of rows. Rows that hold whole documents
# would fill gigabytes per task, so jobs over documents lower these limits.
DOCUMENT_LIMITS = {
    "spark.sql.parquet.columnarReaderBatchSize": 128,  # rows
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 * 1024 * 1024,
}


def build_session(master: str | None = None, app_name: str = "migaudit",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def hold_few_documents(spark: SparkSession) -> None:
    """Lower the session's batch limits to :data:`DOCUMENT_LIMITS`, unless they are lower already."""
    for key, most in DOCUMENT_LIMITS.items():
        limit = int(spark.conf.get(key).rstrip("b"))
        if not 0 < limit <= most:
            spark.conf.set(key, str(most))


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the cluster's checkpoint folder.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local session without one gets a fresh temporary folder;
    on a cluster a missing setting is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="migaudit-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the storage root for one job run."""
    return f"{storage_root(spark)}/migaudit/{label}/{uuid.uuid4().hex}"
