"""Session settings and shared-folder helpers.

Jobs never pick a machine-local folder for intermediate state: anything that
must outlive a task (checkpoints, stream state, written snapshots made by a
job for its own use) goes under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock (timestamps with zone are
# compared as UTC instants), adaptive execution for runtime re-planning of
# joins and skewed partitions, and the RocksDB state store so that streaming
# state is not bounded by executor heap.
JOB_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value into the tasks that run them.

    Python workers then need only PySpark, not this package on their path;
    shipping the package with ``--py-files`` works as well.
    """
    import viewledger
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(viewledger)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    _ship_code_with_tasks()
    for key, value in JOB_CONFIG.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings (such as the state store provider once a stream
            # has started) cannot change at runtime; the builder sets them.
            pass
    return spark


def build_session(master: str | None = None, app_name: str = "viewledger",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    ``driver_memory`` matters in local mode, where the driver JVM runs every
    task; on a cluster the executors' settings come from the deployment.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in JOB_CONFIG.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster in ``spark.checkpoint.dir``.

    Raises when the setting is absent: a job must not fall back to a folder
    that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that keep state or write snapshots"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), "viewledger", job, uuid.uuid4().hex)
