"""Where jobs put the tables they write.

Output goes under the session's ``spark.checkpoint.dir`` (a folder shared by the
whole cluster), in a fresh subfolder per call, so reruns never collide.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by the session.

    When the session names none, the SQL warehouse folder (where the session keeps
    its tables) is used and registered as the checkpoint folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_pryframe_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for a table called ``name``."""
    return f"{shared_dir(spark)}/pryframe/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a new shared folder and read it back.

    This cuts the lineage: later steps that read the result several times do not
    recompute what produced it, and a lost executor costs a file read instead of a
    recomputation.  Unlike an RDD checkpoint, the input is computed only once.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the newest version of the table in ``folder`` and return that version.

    Earlier versions stay, so jobs that still read one are not disturbed, and a run that
    stops halfway leaves the last whole version the newest.
    """
    version = time.time_ns()
    df.write.parquet(f"{folder}/version={version}")
    return df.sparkSession.read.parquet(f"{folder}/version={version}")


def published(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of the table in ``folder``."""
    table = spark.read.parquet(folder)
    newest = table.select(F.max("version")).first()[0]
    return table.where(F.col("version") == newest).drop("version")
