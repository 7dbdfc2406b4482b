"""Session settings the jobs rely on.

Jobs that cut lineage, keep streaming state or write their own outputs do so under
the folder named by ``spark.checkpoint.dir``, which on a cluster is shared storage
every executor can reach. It is read from the session; only when it is unset (a
local run) is a fresh local folder created for it.

Job outputs, ledgers and streaming checkpoints live directly under that folder,
so a later session configured with the same folder resumes them. Spark's own RDD
checkpoints go to the per-application sub-folder Spark creates there.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _configured(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's checkpoint folder, set from the session's setting or, if none, a new local folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = _configured(spark)
        if not folder and not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="termstats-checkpoint-"))
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The stable shared folder: ``spark.checkpoint.dir`` itself, else the folder holding the checkpoints."""
    configured = _configured(spark)
    if configured:
        return configured
    current = ensure_checkpoint_dir(spark)
    return current.rstrip("/").rsplit("/", 1)[0]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for a job's own outputs and state."""
    base = shared_root(spark)
    if "://" in base or base.startswith("file:"):
        return "/".join([base.rstrip("/"), "termstats", *parts])
    return os.path.join(base, "termstats", *parts)


def job_session() -> SparkSession:
    """The session that is active or was submitted (``spark-submit``), else a local one."""
    active = SparkSession.getActiveSession()
    if active:
        return active
    if "SPARK_ENV_LOADED" in os.environ or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.config("spark.sql.session.timeZone", "UTC").getOrCreate()
    return local_session()


def local_session(app_name: str = "termstats", cores: int | str = "*", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the settings the jobs are tuned for (tests, single-machine runs)."""
    n = shuffle_partitions or (os.cpu_count() or 8)
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(n))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
