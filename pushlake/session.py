"""Session settings the library relies on, and where jobs keep their tables.

The caller owns the ``SparkSession``. Report days are UTC calendar days, so
every job entry point pins the session time zone to UTC before it builds a plan.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; dates and date parts depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    On a cluster ``spark.checkpoint.dir`` must point at shared storage. Only a
    local-mode session with no setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "reachable by every executor"
            )
        base = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared checkpoint folder, unique to this call."""
    return f"{shared_dir(spark)}/pushlake/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    An eager checkpoint runs the plan a single time, writing its rows to the
    shared checkpoint folder, so the result survives the loss of an executor
    and later uses read the files instead of recomputing. It also keeps the
    partition count adaptive execution chose, which a cached plan would not.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
