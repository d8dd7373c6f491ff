"""Where jobs keep intermediate and landed data.

Jobs that land tables or keep streaming progress need a folder every executor
can see.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
when a session leaves it unset, the warehouse folder is used instead.  On a
cluster a folder on the driver's own disk is refused, unless the session names
it itself as ``spark.checkpoint.dir`` (a shared mount looks like a local path).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_tablewright"
        scheme = root.partition(":")[0] if ":" in root else "file"
        if scheme == "file" and not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"{root} is on this machine only; set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
