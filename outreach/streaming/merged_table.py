"""Keyed tables that micro-batches add to, without streaming state and without a transactional format.

A batch writes what it adds for each key (a count, a first delivery, ...) as a part of its own.
Readers merge the parts, so a key is found again however late it comes back, and nothing has to be kept in
memory for it. Every few batches the parts so far are merged into a base, and from then on readers
take that base and the later parts only: reading costs the same after a year as after a day.

A part is a folder `batch=<n>-<id>`, a base `base=<n>-<id>` with all batches up to n. Spark marks finished
folders; a batch repeated after a failure gives the same rows again, and readers take one folder for
each number. Nothing is overwritten or deleted: parts up to the newest base may be removed at any time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class MergedTable:
    """A table at `root` with one row per `keys`.

    `merges` gives each other column's aggregate, which must not depend on how rows are grouped
    in between: a sum, a lowest or a highest value.
    """

    root: str
    schema: StructType
    merges: Mapping[str, Column]
    batches_per_base: int = 20
    keys: list[str] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "keys", [c for c in self.schema.names if c not in self.merges])

    def _finished(self, spark: SparkSession, kind: str) -> dict[int, str]:
        """One finished folder for each number."""
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.root.rstrip('/')}/{kind}=*/_SUCCESS")
        found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        folders = sorted(f.getPath().getParent().toString() for f in found)
        return {int(f.rsplit("=", 1)[1].split("-")[0]): f for f in reversed(folders)}

    def merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*(how.alias(c) for c, how in self.merges.items())).select(*self.schema.names)

    def add(self, rows: DataFrame, batch: int) -> None:
        """Store what batch number `batch` adds, and merge all parts if it is time to."""
        spark, root = rows.sparkSession, self.root.rstrip("/")
        self.merged(rows).write.parquet(f"{root}/batch={batch}-{uuid.uuid4().hex}")
        if batch - max(self._finished(spark, "base"), default=-1) >= self.batches_per_base:
            self.read(spark, batch).write.parquet(f"{root}/base={batch}-{uuid.uuid4().hex}")

    def parts(self, spark: SparkSession, last: int | None = None) -> list[str]:
        """The folders that make up the table after batch `last`, or after all batches."""
        bases = {n: f for n, f in self._finished(spark, "base").items() if last is None or n <= last}
        start = max(bases, default=-1)
        later = [f for n, f in self._finished(spark, "batch").items() if n > start and (last is None or n <= last)]
        return ([bases[start]] if bases else []) + sorted(later)

    def part(self, spark: SparkSession, batch: int) -> DataFrame:
        """What batch `batch` added."""
        return spark.read.schema(self.schema).parquet(self._finished(spark, "batch")[batch])

    def read(self, spark: SparkSession, last: int | None = None) -> DataFrame:
        """The table after batch `last`, or after all batches; empty before the first."""
        parts = self.parts(spark, last)
        return self.merged(spark.read.schema(self.schema).parquet(*parts) if parts else spark.createDataFrame([], self.schema))
