"""Session settings and the shared working folder.

Jobs that write (indicator files, current tables, streaming progress) put
their output under one shared folder.  On a cluster that folder is the one
the cluster names in ``spark.checkpoint.dir``; only where the session has
none (a laptop, a test) do we create a fresh private folder and register it.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "personyear.output.dir"


def build_session(master: str | None = None, app_name: str = "personyear",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs rely on.

    Timestamps in the extracts carry no time zone, so the session zone is
    pinned to UTC; adaptive execution coalesces small shuffles and splits
    skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or else the context's checkpoint
    folder).  Only in local mode, when neither is set, does it create a
    private folder and register it as the checkpoint folder; on a cluster
    that is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # The configured folder itself: the context's own checkpoint folder
        # adds a per-application suffix, which would hide saved streaming
        # progress from the next run.
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        # A folder on the driver's disk is invisible to executors on other
        # machines; a cluster must name its shared folder.
        raise RuntimeError("set spark.checkpoint.dir (or personyear.output.dir) to a shared "
                           "folder; a machine-local folder cannot be used on a cluster")
    private = tempfile.mkdtemp(prefix="personyear-")
    sc.setCheckpointDir(private)
    return private


def output_dir(spark: SparkSession) -> str:
    """Where jobs write their files: ``personyear.output.dir`` if set,
    else an ``output`` folder inside the shared folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/personyear-output"


def scoped_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable per-job, per-input folder under the output folder, so a job
    rerun on the same input resumes its own progress and never mixes in
    another input's state."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_dir(spark)}/{job}/{digest}"
