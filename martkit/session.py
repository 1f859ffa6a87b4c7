"""Session helpers: building a session for local runs and finding the shared output folder.

Jobs never start or stop the session they are given. Written tables, reports and lineage
checkpoints go under the shared folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state on local disk with changes kept in the checkpoint, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = "local[*]",
    app_name: str = "martkit",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect.

    ``master=None`` keeps the master given by ``spark-submit``. ``checkpoint_dir`` is applied only
    when the cluster does not already name one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and shared_dir(spark) is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Settings that size scans and shuffles for a run over ``input_bytes`` of input.

    File splits and shuffle partitions aim at ``target_partition_bytes`` each (so a task's data
    fits comfortably in executor memory and spills rarely), with at least three waves of tasks
    over the cluster's cores; adaptive execution then merges small shuffle partitions and splits
    skewed ones at run time.
    """
    partitions = max(3 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes * 2),
    }


def shared_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None when the session has none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds a per-application folder; outputs live beside it.
        return current.rstrip("/").rsplit("/", 1)[0]
    return None


def output_root(spark: SparkSession, explicit: str | None = None) -> str:
    """Where jobs write tables and reports.

    ``explicit`` if given; else under the shared folder named by ``spark.checkpoint.dir``. A session
    on one machine may go without it and use its warehouse folder; on a cluster that is an error.
    """
    if explicit:
        return explicit.rstrip("/")
    root = shared_dir(spark)
    if root is None:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/martkit"


def require_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to.

    A folder already named by the session is used as it is; only when none is named are
    checkpoints placed under the job output folder.
    """
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) or f"{output_root(spark)}/_checkpoints")


def new_run_id() -> str:
    """A sortable, unique id for one run of a job (UTC time first, then a random suffix)."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"
