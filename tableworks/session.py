"""Where jobs keep the tables they write.

Jobs write their results, archives, batch states and streaming checkpoints
under the shared folder the cluster names in ``spark.checkpoint.dir``. On a
local session without that setting a private temporary folder is used, so
tests run anywhere; on a cluster the setting is required.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for job output, read from the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tableworks-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/tableworks/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def run_timestamp() -> _dt.datetime:
    """The time a run starts, captured once so every row of the run shares it."""
    return _dt.datetime.now().replace(microsecond=0)
