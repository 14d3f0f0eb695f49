"""Session settings and the shared working folder.

Jobs that write intermediate or final files put them under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
A local session without that setting (unit tests, a laptop) gets a private
folder instead; a cluster session without it is refused, because a
machine-local folder would not be visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job over large text collections wants on any cluster: adaptive
# execution re-plans shuffles at runtime (coalescing small partitions and
# splitting skewed ones), and Arrow moves rows to Python in columnar batches.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Group by all keys, not by the one a join before happened to use: a very
    # large file then does not gather in one task.
    "spark.sql.requireAllClusterKeysForDistribution": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "linetally",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` applied.

    ``conf`` entries override the recommended ones.  The web UI stays off:
    batch jobs never need it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session.

    Uses the session's checkpoint folder when one is set.  Otherwise, in
    local mode only, a private folder is created and registered as the
    checkpoint folder so that ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor "
            "can reach (HDFS, object store) before running file-writing jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linetally-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under :func:`checkpoint_root`.

    Each call gets its own path, so returned lazy DataFrames that read from
    it stay valid after the call returns.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
