"""Folders for tables that one step writes and the next reads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from outreach.session import checkpoint_root

#: Whether Spark deletes a query's shuffle files when it ends, instead of when its plan is garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path below the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """`frame` written as Parquet to shared storage and read again, so that later steps start
    from the files and not from its whole lineage. Its shuffle files go once it is written."""
    folder, conf = new_folder(frame.sparkSession, name), frame.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        frame.write.option("compression", "zstd").parquet(folder)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
