"""Session helpers: UTC time zone and the shared folder for written state.

Jobs that write tables or streaming checkpoints put them under the folder the
cluster names in `spark.checkpoint.dir`, so every executor and a restarted
driver see the same files. The setting is read from the session, never
invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; change times are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises if the cluster names none: a machine-local fallback would lose
    state when an executor or the driver is replaced.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; tideline keeps tables and stream "
            "checkpoints under that shared folder"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` write under the session's shared checkpoint folder.

    The SparkContext only picks `spark.checkpoint.dir` up at start; when the
    setting came later, the context is pointed at it here. Returns the folder.
    """
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tideline/{job}/{uuid.uuid4().hex}"


# Settings the jobs are designed around. Adaptive execution sizes shuffles and
# joins at run time: it coalesces small partitions, splits skewed join
# partitions, and broadcasts a join side only when its measured size is under
# the threshold. Partition sizes target ~256 MB so tasks fit executor memory.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_settings(spark: SparkSession) -> dict[str, str]:
    """Set each recommended setting the session leaves unset; returns what was set."""
    changed = {}
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None or key == "spark.sql.session.timeZone":
            spark.conf.set(key, value)
            changed[key] = value
    return changed
