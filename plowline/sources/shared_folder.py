"""The folder that every machine of a cluster sees, for data kept between stages."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting to delete the shuffle files of a query as soon as it has ended.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    A session on one machine without that setting gets a new local folder; on a
    cluster a missing setting is an error, since no local folder would be seen
    by the other machines.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    folder = tempfile.mkdtemp(prefix="plowline-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def kept(frame: DataFrame) -> DataFrame:
    """The frame computed once and stored in the shared folder, so that a lost
    executor loses none of it and later stages do not compute it again."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of plans that are no longer in use.

    It does so once the driver's garbage collector finds such a plan, which can
    take long in an idle driver.  Asking for it pays after shuffles about as
    large as the input.
    """
    for _ in range(2):  # what Python lets go of in the first turn is garbage in the JVM by the second
        gc.collect()
        spark.sparkContext._jvm.System.gc()


def stored(frame: DataFrame, codec: str = "zstd") -> DataFrame:
    """The frame written as a new Parquet table in the shared folder, and read back.

    Like ``kept``, but later plans read only the columns they need and know the
    table's size, and Spark deletes the shuffle files behind it at once.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/stored-{uuid.uuid4().hex}"
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        frame.write.option("compression", codec).parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)
