"""Where jobs keep the tables they write.

Jobs write reports and cut long lineages with written tables.  On a cluster
these must live in shared storage, so the location comes from the session's
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a private temporary folder, which is then also used as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one up in local mode."""
    configured = spark.conf.get(_CONF_KEY, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; point it at shared storage before running jobs on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="tallyguard-")
    spark.conf.set(_CONF_KEY, folder)
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/runs/{fresh_name(job)}"


def fresh_name(start: str) -> str:
    """``start`` with an ending that no other name has."""
    return f"{start}-{uuid.uuid4().hex[:12]}"
