"""Session helpers: a configured SparkSession and the shared working folder.

On a cluster the session comes from the platform; ``build_session`` is for local
runs and tests.  Jobs never pick a machine-local folder: scratch output goes
under the checkpoint folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark delete checkpoint files of frames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "reviewlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for the session, if any."""
    try:
        sc_dir = spark.sparkContext.getCheckpointDir()
    except Exception:
        sc_dir = None  # sessions without a local SparkContext only expose the setting
    if sc_dir:
        return sc_dir
    return spark.conf.get("spark.checkpoint.dir", None) or None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later passes.

    With a checkpoint folder configured the rows are written there and the
    returned frame reads them back, so its lineage is cut and a lost executor
    costs nothing; otherwise the rows are cached in memory and on disk, and lost
    blocks are recomputed from the lineage.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path for one run's scratch output, on shared storage.

    It lies under the checkpoint folder the cluster names in
    ``spark.checkpoint.dir``; a session without one falls back to its table
    warehouse folder, which is shared storage as well.  A machine-local
    temporary folder is never used, since executors on other hosts could not
    see it.
    """
    base = checkpoint_dir(spark)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch"
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
