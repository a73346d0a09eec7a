"""Session-level helpers: where jobs keep their outputs and checkpoints.

Jobs write their tables and text files below a shared *work root*.  On a cluster this must be
a folder every executor can reach, so it is taken from the session:

1. ``spark.plinth.workdir`` when set, else
2. the checkpoint folder named by ``spark.checkpoint.dir``.

Only a local-mode session with neither setting gets a fresh folder of its own (this is what
tests and single-machine use see); a cluster session without them is an error rather than a
silent write to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORKDIR_CONF = "spark.plinth.workdir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


# Session settings suited to large runs of these jobs.  Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions and turns joins into broadcasts once the real
# sizes are known; 128 MB input splits and shuffle partitions keep every task well inside
# executor memory; Arrow batches of 10,000 rows bound the memory of the Python stages.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.session.timeZone": "UTC",
}


def recommended_builder(builder, shuffle_partitions: int | None = None):
    """Apply :data:`RECOMMENDED_CONF` to a ``SparkSession.builder``.

    ``shuffle_partitions`` is the starting number of shuffle partitions; size it to about the
    largest shuffle in bytes divided by 128 MB (adaptive execution merges what turns out small).
    """
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, CHECKPOINT_CONF)
    if configured is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs"
            )
        configured = tempfile.mkdtemp(prefix="plinth-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs create their run folders."""
    configured = _conf(spark, WORKDIR_CONF)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh, unique folder name for one run of ``job`` (or ``out_dir`` when the caller gives
    one).  Nothing is created here: Spark creates the folders it writes into, on any file system."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{work_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
