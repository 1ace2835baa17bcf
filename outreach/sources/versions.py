"""Tables that are replaced as a whole, on storage without a transactional table format.

Every publication is a new folder `version=<n>` below the table's root; nothing is overwritten.
Spark marks a finished write with `_SUCCESS`, so readers take the newest finished version and
never see one that a failed job left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, root: str, marker: str = "") -> list[int]:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/version=*{marker}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    paths = [f.getPath().getParent() if marker else f.getPath() for f in found]
    return sorted(int(p.getName().removeprefix("version=")) for p in paths)


def read_newest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest finished version of the table, or None before the first publication."""
    finished = _versions(spark, root, "/_SUCCESS")
    return spark.read.parquet(f"{root.rstrip('/')}/version={finished[-1]}") if finished else None


def publish(table: DataFrame, root: str) -> int:
    """Write `table` as the next version and return its number. It may be derived from the newest
    version. One job at a time may publish to a root."""
    number = max(_versions(table.sparkSession, root), default=0) + 1
    table.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/version={number}")
    return number
