"""Session settings and the shared storage folder for jobs.

Jobs that write outputs or keep streaming state put them under the folder the
cluster names in `spark.checkpoint.dir`, which on a cluster is shared storage
every executor can reach. Only a local-mode session without that setting falls
back to a fresh temporary folder, because there the only machine is this one.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# SQL settings the jobs are designed around. Adaptive execution re-plans joins by
# their measured size and splits skewed shuffle partitions; the window group limit
# lets a per-group top-n (the seeded sample, the head subset) cut each group to n
# rows on the map side, before the shuffle, for n up to the threshold. They only
# change plans, never results, so jobs apply them to the session they are given.
JOB_SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
}

# Further settings for sessions this module builds.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

_fallback_dirs: dict = {}


def apply_job_settings(spark: SparkSession) -> None:
    """Applies the SQL settings the jobs rely on to a session."""
    for key, value in JOB_SQL_SETTINGS.items():
        spark.conf.set(key, value)


def build_session(master: str = "local[*]", app_name: str = "paireval", shuffle_partitions: int = 8) -> SparkSession:
    """A session configured for the jobs (Spark UI off, Arrow on)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**JOB_SQL_SETTINGS, **SESSION_SETTINGS}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for outputs and state: `spark.checkpoint.dir` joined with `parts`.

    Raises on a cluster where the setting is missing; a local-mode session
    without it gets one fresh temporary folder for its lifetime.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and state")
        key = spark.sparkContext.applicationId
        if key not in _fallback_dirs:
            _fallback_dirs[key] = tempfile.mkdtemp(prefix="paireval-")
        base = _fallback_dirs[key]
    return "/".join([base.rstrip("/"), "paireval", *parts])
