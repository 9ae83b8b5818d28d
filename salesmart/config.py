"""Where jobs keep their output and checkpoints.

A cluster names a shared folder in ``spark.checkpoint.dir`` (or the session's
checkpoint directory). Written tables go under ``spark.salesmart.warehouse``
when that is set, else under ``<checkpoint dir>/salesmart``. Only a local-mode
session without either setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.salesmart.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a scratch folder only when
    the session is local and has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by the cluster before running jobs"
            )
        configured = tempfile.mkdtemp(prefix="salesmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_LOCAL_ROOTS: dict[str, str] = {}


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of written tables for this session.

    Published tables must outlive the application that wrote them (a rerun
    after a crash reads them), so the default is a ``salesmart`` folder in the
    shared folder named by ``spark.checkpoint.dir`` itself, not in the
    per-application subfolder Spark creates inside it.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get(CHECKPOINT_CONF, None)
    if shared:
        return f"{shared.rstrip('/')}/salesmart"
    if not _is_local(spark):
        raise RuntimeError(f"set {WAREHOUSE_CONF} or {CHECKPOINT_CONF} to a folder shared by the cluster")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="salesmart-warehouse-")
    return _LOCAL_ROOTS[app]
