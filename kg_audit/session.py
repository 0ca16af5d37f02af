"""Session settings and the shared folder that jobs write their files to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the audits are planned for: adaptive execution re-plans joins from
# measured sizes (broadcasting small sides, splitting skewed partitions) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, for files that jobs write.

    ``spark.checkpoint.dir`` names it; a session without that setting uses its
    warehouse folder, which every executor reaches too.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new path under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/kg-audit/{name}-{uuid.uuid4().hex}"
