"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import re
import shutil
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC days, adaptive re-planning with skew-join
# splitting, and partition coalescing so small inputs do not pay for
# hundreds of empty shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "marquee", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables, checkpoints and streaming progress live under it. The
    setting must point at storage every executor can reach. Only a session
    that runs in this one process may leave it unset; it gets a temporary
    folder.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[[^,\]]*(,[^\]]*)?\])?", context.master):
            raise ValueError("spark.checkpoint.dir is not set; name a shared folder for job state")
        path = tempfile.mkdtemp(prefix="marquee-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs with pandas functions need it there. Where the package is already
    installed on the executors this only adds a small archive; otherwise it
    plays the part of ``--py-files``. Done once per Spark context.
    """
    sc = spark.sparkContext
    if getattr(sc, "_marquee_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="marquee-py-")
    archive = shutil.make_archive(os.path.join(staging, "marquee"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="marquee")
    sc.addPyFile(archive)
    sc._marquee_shipped = True
