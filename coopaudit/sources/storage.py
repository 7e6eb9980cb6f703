"""Where jobs keep their outputs and intermediate tables.

Jobs write only below the shared folder that the cluster names in
``spark.checkpoint.dir`` (or an explicit folder passed by the caller), never to a
machine-local temporary folder: executors on other hosts must see the files, and a
job restarted after a lost executor must find them again.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return base.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for job outputs and lineage cuts."""
    return "/".join([shared_root(spark), *[p.strip("/") for p in parts]])
