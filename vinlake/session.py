"""Session settings the engine relies on.

Times are stored without zone, so the session runs in UTC; ANSI mode
makes malformed casts fail instead of silently producing NULL.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume to an existing session."""
    for key, value in ENGINE_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "vinlake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's settings.

    The checkpoint folder, which must be shared storage on a cluster, is
    taken from ``spark.checkpoint.dir`` in ``extra`` or the cluster's own
    configuration.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**ENGINE_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and job output.

    On a cluster it raises when none is configured, because a
    machine-local fallback would lose data when an executor goes away; a
    local-mode session, which has only one machine, gets a new folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found and spark.sparkContext.master.startswith("local"):
            # A single-machine session: its own disk is the shared storage.
            found = tempfile.mkdtemp(prefix="vinlake-checkpoints-")
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir() or found
    if not found:
        raise RuntimeError(
            "No checkpoint folder is configured: set spark.checkpoint.dir to a shared path"
        )
    return found
