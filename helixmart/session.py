"""Spark session settings and the shared work folder that jobs write into.

Jobs never pick a machine-local folder on a cluster: every table, checkpoint
and landing folder lives under the shared folder that the cluster names in
``spark.checkpoint.dir``.  Only a local session that names none gets a fresh
scratch folder, so that tests and laptop runs work without setup.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings that every job relies on: adaptive execution (partition
#: coalescing and skew-join splitting), UTC timestamps, ANSI casts and a
#: RocksDB state store so that streaming state can exceed executor memory.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


#: Additional settings for a cluster session reading tens of terabytes: many
#: shuffle partitions that adaptive execution coalesces to ~256 MB each, larger
#: scan splits, and an explicit skew threshold so a hot gene's partition is
#: split in joins.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxRecordsPerFile": "20000000",
}


def build_session(master: str | None = None, app_name: str = "helixmart",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if master is None or not master.startswith("local"):
        conf.update(CLUSTER_CONF)  # submitted to a cluster (master chosen by spark-submit)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


SETTINGS_APPLIED_KEY = "helixmart.settings.applied"


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings of ``DEFAULT_CONF`` to an existing session (once)."""
    if spark.conf.get(SETTINGS_APPLIED_KEY, None) == "true":
        return
    spark.conf.set(SETTINGS_APPLIED_KEY, "true")
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql.") and "stateStore" not in key:
            try:
                spark.conf.set(key, value)
            except Exception:  # a static setting fixed at session start
                pass


LOCAL_ROOT_KEY = "helixmart.local.root"


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared work folder (``spark.checkpoint.dir``).

    A local session without one gets a fresh folder under the system temp
    directory, kept for the session's lifetime, which also becomes its
    checkpoint directory.  A cluster session without one is an error: a
    machine-local folder would lose data whenever an executor is lost.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    local = spark.conf.get(LOCAL_ROOT_KEY, None)
    if local:
        return local
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    root = tempfile.mkdtemp(prefix="helixmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    spark.conf.set(LOCAL_ROOT_KEY, root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared work folder."""
    return f"{shared_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and return it with a short lineage.

    Iterative jobs call this every round so that a lost executor recomputes
    one round, not the whole loop, and plans stay small.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
