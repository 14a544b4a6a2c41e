"""Session helpers: building a session and locating shared work folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library expects.  AQE re-plans joins (turning a
# sort-merge join into a broadcast only when the runtime size is under the
# broadcast threshold), coalesces small shuffle partitions and splits skewed
# join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "wxbars",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names for this session.

    Lineage of iterative jobs is cut with reliable checkpoints and scratch
    tables go below this folder, so it must be visible to every executor.  Only
    a session that runs in one process gets a temporary folder where none is set.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found and re.fullmatch(r"local(\[[^\[\]]*\])?", spark.sparkContext.master):
        found = tempfile.mkdtemp(prefix="wxbars-")
        spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder")
    return found


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint folder for one run's output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/wxbars-work/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Compute a DataFrame once into the shared checkpoint folder and cut its
    lineage, so later jobs (and retries after a lost executor) read the
    stored rows instead of recomputing the whole plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
