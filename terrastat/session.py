"""Spark session helpers and the locations a job may write to.

Jobs never invent storage locations on their own.  Intermediate tables
and stored results live under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage on a real cluster); a session
option ``spark.terrastat.warehouse`` overrides the root of stored tables.
Only a local-mode session without any setting gets a private scratch
folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.terrastat.warehouse"
# Version of the stored-table and stream-checkpoint layouts; bumped whenever
# a layout changes, so new code never resumes from an incompatible store.
STORE_LAYOUT = 3

# Settings that matter at scale: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time and splits skewed join
# partitions; the file split size keeps scan tasks within executor memory.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "terrastat",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, read from the session.

    A local session with no setting gets a fresh private folder; a cluster
    session without ``spark.checkpoint.dir`` is an error, because a
    machine-local folder would not be visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or current
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="terrastat-ckpt-")
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of stored tables."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/terrastat-warehouse-v{STORE_LAYOUT}"


def warehouse_for(spark: SparkSession, data_dir: str) -> str:
    """Stored tables derived from one input folder.

    Each input folder gets its own namespace, so that incremental jobs
    (which skip work already stored) never mix results of different inputs.
    """
    path = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    tag = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    name = os.path.basename(path.rstrip("/")) or "data"
    return f"{warehouse_root(spark)}/{name}-{tag}"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_with_tasks(module) -> None:
    """Send the functions of ``module`` to Python workers by value.

    Python code that runs inside tasks (pandas UDFs, stateful stream
    functions) then works even where the package is not installed on the
    executors; only standard dependencies (pandas, numpy) must be present.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
