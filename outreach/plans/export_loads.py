"""Loading call and send export files from folders that keep growing.

Each run lists the folders, leaves out the files that earlier runs have loaded, and reads the rest. It adds
their decoded calls to the call table and their touches to the stored counts. The record of loaded files is
written last and names the folder of every run. What a failed run left behind is therefore never read, and
the next run loads those files again. One run at a time may write to a root.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from outreach.functions import labels as lb
from outreach.plans import feedback as fb
from outreach.sources.delimited import files_in, scan_files
from outreach.sources.tables import CALL_LOG, SEND_LOG
from outreach.sources.versions import publish, read_newest
from outreach.streaming.feeds import merge_touch_counts, touch_rows

FILES_SCHEMA = StructType([
    StructField("source", StringType()), StructField("file_name", StringType()), StructField("run", IntegerType()),
    StructField("rows", LongType()), StructField("effective", LongType()), StructField("touches", LongType()),
    StructField("folder", StringType())])


def with_columns(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """`columns` of `rows`, by name; those that no file has are NULL."""
    return rows.select(*(c if c in rows.columns else F.lit(None).cast("string").alias(c) for c in columns))


@dataclass(frozen=True)
class ExportLoads:
    """The call table, touch counts and record of loaded files below `root`."""

    root: str

    def files(self, spark: SparkSession) -> DataFrame:
        """One row per loaded file: its run, rows, effective calls and rows that count as touches."""
        record = read_newest(spark, f"{self.root}/files")
        return spark.createDataFrame([], FILES_SCHEMA) if record is None else record

    def _new_files(self, spark: SparkSession, source: str, folder: str) -> dict[str, str]:
        """Path by name of the files in `folder` that no run has loaded."""
        loaded = self.files(spark).where(F.col("source") == source).select("file_name")
        return {r["file_name"]: r["path"] for r in files_in(spark, folder).join(loaded, "file_name", "left_anti").collect()}

    def load(self, spark: SparkSession, call_folder: str, send_folder: str) -> int:
        """Load the files that are new in both folders, and return the number of this run.

        Call files are separated by `,`, or by tabs if they end in `.txt`; send files by `;`. Columns are
        matched by name and read as text. Quoted values may hold separators, quotes and line breaks.
        """
        record, folder = self.files(spark), f"{self.root}/runs/{uuid.uuid4().hex}"
        last = record.orderBy(F.desc("run")).select("run", "folder").first()
        new = {CALL_LOG: self._new_files(spark, CALL_LOG, call_folder), SEND_LOG: self._new_files(spark, SEND_LOG, send_folder)}
        # Stored once, as everything below reads them.
        calls = with_columns(scan_files(spark, call_folder, [*new[CALL_LOG].values()], ",", multi_line=True),
                             ("file_name", *fb.CALL_COLUMNS)).checkpoint()
        sends = with_columns(scan_files(spark, send_folder, [*new[SEND_LOG].values()], ";", ";", multi_line=True),
                             tuple(c for c in fb.SEND_COLUMNS if c != "file_time")).checkpoint()
        fb.call_results_from(calls).write.parquet(f"{folder}/calls")
        touches = touch_rows(sends, calls, "file_name").withColumn("Cantidad", F.lit(1).cast("long"))
        counts = merge_touch_counts(touches)
        if last:
            counts = merge_touch_counts(counts.unionByName(spark.read.parquet(f"{last['folder']}/touch_counts")))
        counts.write.parquet(f"{folder}/touch_counts")

        number = last["run"] + 1 if last else 1
        listed = spark.createDataFrame([(source, name) for source, names in new.items() for name in names], "source string, file_name string")
        measures = {"rows": F.lit(1), "effective": F.lit(0), "touches": F.lit(0)}
        rows = calls.select(F.lit(CALL_LOG).alias("source"), "file_name", F.lit(1).alias("rows"),
                            lb.is_effective("status").cast("int").alias("effective"), F.lit(0).alias("touches"))
        rows = rows.unionByName(sends.select(F.lit(SEND_LOG).alias("source"), "file_name", *(v.alias(c) for c, v in measures.items())))
        counted = touches.select(F.when(F.col("Recurso") == "IVR", CALL_LOG).otherwise(SEND_LOG).alias("source"), "file_name",
                                 F.lit(0).alias("rows"), F.lit(0).alias("effective"), F.lit(1).alias("touches"))
        per_file = rows.unionByName(counted).groupBy("source", "file_name").agg(*(F.sum(c).alias(c) for c in measures))
        # Files without rows are recorded too, so that they are not read again.
        loaded = listed.join(per_file, ["source", "file_name"], "left").fillna(0).select(
            "source", "file_name", F.lit(number).alias("run"), *measures, F.lit(folder).alias("folder"))
        publish(record.unionByName(loaded), f"{self.root}/files")
        return number

    def calls(self, spark: SparkSession) -> DataFrame:
        """All loaded calls, decoded."""
        folders = [r["folder"] for r in self.files(spark).select("folder").distinct().collect()]
        return spark.read.parquet(*(f"{folder}/calls" for folder in folders))

    def touch_counts(self, spark: SparkSession) -> DataFrame:
        """Touches per account and channel over all loaded files."""
        newest = self.files(spark).orderBy(F.desc("run")).select("folder").first()["folder"]
        counts = spark.read.parquet(f"{newest}/touch_counts")
        return counts.withColumnsRenamed({"other": "Cuenta_Sin_Punto", "stage": "Marca"}).select(*fb.TOUCH_COLUMNS)
