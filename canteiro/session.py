"""Session defaults and the shared work folder.

Jobs that write intermediate state (stream checkpoints, upsert state, staged
landings) keep it under the shared folder the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local temporary
folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics so bad text fails instead of
# turning into nulls, UTC session time, adaptive execution for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast switching).
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "canteiro", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL defaults on an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that keep state")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/canteiro/{purpose}-{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df):
    """Compute ``df`` once into the shared checkpoint folder, cutting lineage.

    Spark removes the copy once nothing refers to the result any more
    (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    checkpoint_root(spark)
    return df.checkpoint()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder matches ``path``, in any file system Spark can reach."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(location.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(location))


def remove_new_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job created itself in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
