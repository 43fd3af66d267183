"""Session settings the warehouse relies on, and the shared scratch folder.

All timestamps in the warehouse are ``TIMESTAMP_NTZ``: wall-clock values
without a zone.  Arithmetic on them is done through day-time intervals, which
no time zone touches, but a UTC session keeps any conversion that Spark does
on its own (for example when writing CSV) from shifting values.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Runtime re-planning: coalesce small shuffle partitions, turn joins whose
    # measured side is small into broadcasts, and split skewed join partitions
    # (one seller holds about a tenth of all order lines).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every warehouse job needs to ``spark`` and return it."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and job-owned tables.

    This is the checkpoint folder the cluster names in ``spark.checkpoint.dir``.
    A local session without one gets a fresh local folder, registered as the
    checkpoint folder.  On a cluster that would leave every executor writing to
    its own disk, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="martforge-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared folder for one job run."""
    base = spark.conf.get("martforge.warehouse.dir", None) or shared_dir(spark) + "/martforge"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
