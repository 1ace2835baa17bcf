"""Delimited-text sources and sinks: single files, folder trees with mixed layouts, line
counts, and headed CSV outputs written in sorted, numbered parts.

Everything is read as strings with a declared or header schema (no inference pass), and
outputs are written by the executors in parallel; part files are renamed through the
Hadoop FileSystem API so the same code works on local disks and shared storage.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from outreach.operators.ordering import contiguous_batches, ids_at, with_file_position, with_read_position


# Quotes inside quoted values are doubled, so quotes and backslashes come back as they were.
AS_GIVEN = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

#: Parts of one list that are written at the same time.
PARTS_AT_ONCE = 16


def _path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def plain_path(url: str) -> Column:
    """File paths and names as they are: Spark gives them as URLs, where a space is `%20` and a plus
    sign stands for itself."""
    return F.url_decode(F.replace(F.col(url), F.lit("+"), F.lit("%2B")))


def replace_folder(spark: SparkSession, folder: str, write: Callable[[str], None]) -> None:
    """Have `write` fill a new folder, then put it in the place of `folder`.

    Readers see the old files or the new ones, never a part. What lay there before is moved
    aside to `_replaced-<id>` in the same parent folder; nothing is deleted.
    """
    parent, name = folder.rstrip("/").rsplit("/", 1)
    run = uuid.uuid4().hex
    staging = f"{parent}/_staging-{name}-{run}"
    write(staging)
    final, fs = _path(spark, folder.rstrip("/"))
    if fs.exists(final) and not fs.rename(final, _path(spark, f"{parent}/_replaced-{name}-{run}")[0]):
        raise RuntimeError(f"could not move aside {folder}")
    if not fs.rename(_path(spark, staging)[0], final):
        raise RuntimeError(f"could not publish {folder}")


def string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def scan_delimited(spark: SparkSession, path: str, columns: Sequence[str] | None = None, sep: str = ";",
                   encoding: str = "UTF-8") -> DataFrame:
    """Read a headed delimited file (or folder of them) with every column as a string.

    With `columns` the schema is declared (positional, header skipped); without, names come
    from the header. Values keep their spaces: the cleaning rules decide what padding means.
    """
    reader = spark.read.options(**AS_GIVEN, sep=sep, encoding=encoding, mode="PERMISSIVE")
    if columns is not None:
        return reader.schema(string_schema(columns)).csv(path)
    return reader.option("inferSchema", False).csv(path)


def scan_same_layout(spark: SparkSession, folder: str, columns: Sequence[str], sep: str = ";") -> DataFrame:
    """All top-level `.csv` files of a folder read as one table, by position."""
    return spark.read.options(**AS_GIVEN, sep=sep, pathGlobFilter="*.csv").schema(string_schema(columns)).csv(folder)


def files_in(spark: SparkSession, folder: str) -> DataFrame:
    """(path, file_name) of all `.csv` and `.txt` files in a folder tree; `file_name` is relative to `folder`.

    Spark lists the folders in parallel and reads no content.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.{csv,txt}")
             .load(folder).select("path"))
    return files.select("path", name_within(folder, F.col("path")))


def _root_of(folder: str) -> str:
    """The folder without scheme or closing slash."""
    return folder.rstrip("/").split("://")[-1].removeprefix("file:")


def name_within(folder: str, path: Column) -> Column:
    """File paths relative to `folder`, which lies above them, as `file_name`."""
    return F.regexp_replace(path, rf"^.*?\Q{_root_of(folder)}/\E", "").alias("file_name")


def _headers(spark: SparkSession, folder: str, files: Sequence[str]) -> dict[str, str]:
    """The first line of each file by its path relative to `folder`, found by Spark's tasks. Empty files have none."""
    lines = spark.read.text(list(files)).select(
        name_within(folder, plain_path("_metadata.file_path")), "value", F.monotonically_increasing_id().alias("at"),
        F.col("_metadata.file_block_start").alias("block"))
    # One task reads a block from its start on, so the first line has the lowest id there.
    first = lines.where("block = 0").groupBy("file_name").agg(F.min_by("value", "at").alias("header"))
    return {r["file_name"]: r["header"] for r in first.toLocalIterator()}


def scan_folder(spark: SparkSession, folder: str, csv_sep: str = ",", txt_sep: str = "\t",
                multi_line: bool = False) -> DataFrame:
    """A folder tree whose files differ in columns, as one table united by column name.

    `.txt` files are tab-separated, `.csv` files use `csv_sep`. Files are grouped by
    (separator, header line) and each group is read with one multi-file scan, so the number
    of Spark reads grows with the number of layouts, not files. Missing columns are NULL and
    `file_name` holds the path relative to `folder`. With `multi_line`, quoted values may hold
    line breaks; each file is then read by one task.
    """
    return scan_files(spark, folder, [r[0] for r in files_in(spark, folder).select("path").collect()], csv_sep, txt_sep, multi_line)


def scan_files(spark: SparkSession, folder: str, files: Sequence[str], csv_sep: str = ",", txt_sep: str = "\t",
               multi_line: bool = False) -> DataFrame:
    """`scan_folder` for chosen files below `folder`."""
    groups: dict[tuple[str, str], list[str]] = {}
    headers = _headers(spark, folder, files) if files else {}
    for path in files:
        header = headers.get(path.split(f"{_root_of(folder)}/", 1)[-1], "")
        groups.setdefault((txt_sep if path.endswith(".txt") else csv_sep, header), []).append(path)
    out: DataFrame | None = None
    for (sep, header), paths in groups.items():
        cols = next(csv.reader([header], delimiter=sep), [])
        part = (spark.read.options(**AS_GIVEN, sep=sep, multiLine=multi_line).schema(string_schema(cols)).csv(paths)
                .withColumn("file_name", F.col("_metadata.file_path")))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        return spark.createDataFrame([], StructType([StructField("file_name", StringType())]))
    return out.withColumn("file_name", name_within(folder, plain_path("file_name")))


def count_lines(spark: SparkSession, paths: str | Sequence[str], encoding: str = "UTF-8") -> DataFrame:
    """Physical lines per file, header included, counted in parallel by the executors."""
    text = spark.read.option("encoding", encoding).text(paths if isinstance(paths, str) else list(paths))
    return text.groupBy(plain_path("_metadata.file_path").alias("file_name")).agg(F.count(F.lit(1)).alias("lines"))


def _rename_parts(spark: SparkSession, folder: str, label: str, suffix: str = ".csv") -> list[str]:
    """Rename `part-*` files of a written folder to `<label> Part- i<suffix>` in part order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    names = sorted(st.getPath().getName() for st in fs.listStatus(root) if st.getPath().getName().startswith("part-"))
    out = []
    for i, name in enumerate(names, start=1):
        target = f"{label} Part- {i}{suffix}"
        fs.rename(jvm.org.apache.hadoop.fs.Path(root, name), jvm.org.apache.hadoop.fs.Path(root, target))
        out.append(target)
    return out


def write_delimited(df: DataFrame, folder: str, parts: int = 1, sort_keys: Sequence[str | Column] = (),
                    sep: str = ",", label: str = "Part", descending: bool = False) -> list[str]:
    """Replace `folder` by `parts` headed delimited files and return their names.

    Rows are range-partitioned on the sort keys and sorted within each part, so reading the
    parts in name order gives the rows in sort order. Empty strings are written bare and
    padded values keep their spaces.
    """
    keys = [F.col(k) if isinstance(k, str) else k for k in sort_keys]
    if descending:
        keys = [k.desc_nulls_last() for k in keys]
    out = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys) if keys else df.repartition(parts)
    names: list[str] = []

    def write(path: str) -> None:
        out.write.options(**AS_GIVEN, sep=sep, emptyValue="").csv(path)
        names.extend(_rename_parts(df.sparkSession, path, label))

    replace_folder(df.sparkSession, folder, write)
    return names


def write_equal_parts(df: DataFrame, folder: str, parts: int, order: Sequence[Column], label: str,
                      unwritten: Sequence[str] = (), sep: str = ",") -> None:
    """Replace `folder` by `<label> Part- 1.csv` ... `<label> Part- <parts>.csv`, sorted by `order`.

    Of n rows every part holds the next n // parts, the last one also the remainder. A part is
    one file and so one task: choose `parts` by the size a file may have. The rows are sorted in many
    small partitions and stored; the task of a part then passes its rows on in that order and holds none
    of them. Columns named in `unwritten` only sort. A part without rows has no file.
    """
    spark = df.sparkSession
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).drop(*unwritten).checkpoint()
    tagged, total = ordered.withColumn("__id", F.monotonically_increasing_id()), ordered.count()
    # With fewer rows than parts, the last part holds them all.
    numbers = range(1, parts + 1) if total >= parts else [parts] if total else []
    starts = ids_at(tagged, [i * (total // parts) for i in range(len(numbers))], "__id")

    def write(path: str) -> None:
        _path(spark, path)[1].mkdirs(_path(spark, path)[0])

        def write_part(number: int, start: int, end: int | None) -> None:
            own = tagged.where((F.col("__id") >= start) & (F.col("__id") < end if end is not None else F.lit(True)))
            folder, fs = _path(spark, f"{path}/_part-{number}")
            own.drop("__id").coalesce(1).write.options(**AS_GIVEN, sep=sep, emptyValue="").csv(f"{path}/_part-{number}")
            (found,) = fs.globStatus(_path(spark, f"{path}/_part-{number}/part-*")[0])
            if not fs.rename(found.getPath(), _path(spark, f"{path}/{label} Part- {number}.csv")[0]):
                raise RuntimeError(f"could not name part {number} of {label}")
            fs.delete(folder, True)

        with ThreadPoolExecutor(PARTS_AT_ONCE) as pool:
            list(pool.map(write_part, numbers, starts, [*starts[1:], None]))

    replace_folder(spark, folder, write)


def read_with_lines(spark: SparkSession, folder: str, columns: Sequence[str], sep: str = ",") -> DataFrame:
    """The rows of a folder's headed files with `file_name` and `line`, their place in the file from 1."""
    rows = spark.read.options(**AS_GIVEN, sep=sep, pathGlobFilter="*.csv").schema(string_schema(columns)).csv(folder)
    return with_file_position(rows.select("*", plain_path("_metadata.file_name").alias("file_name")), "line", each_file=True)


def write_fanout(df: DataFrame, folder: str, subset_col: str, sep: str = ";", sort_keys: Sequence[str] = ()) -> None:
    """One folder per subset value (`<subset_col>=<value>`), written by a single job.

    Rows are not shuffled by subset: every task writes its own part of each subset it holds,
    so a subset with most of the rows is still written by all tasks in parallel.
    """
    out = df.sortWithinPartitions(subset_col, *sort_keys)
    writer = out.write.partitionBy(subset_col).options(**AS_GIVEN, sep=sep)
    replace_folder(df.sparkSession, folder, writer.csv)


def split_contiguous(df: DataFrame, folder: str, n_batches: int, order_by: Sequence[str] | None = None,
                     sep: str = ";") -> DataFrame:
    """Write rows as `n_batches` consecutive batches (`batch=1..N`), every file with a header.

    Rows are numbered in read order (or by `order_by`). They are checkpointed first: numbering
    reads them twice, and only stored rows are sure to lie in the same partitions both times.
    Every task writes its own part of a batch. Returns the numbered rows with their batch.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    batched = contiguous_batches(with_read_position(df.checkpoint(), "__pos"), "__pos", n_batches)
    writer = (batched.sortWithinPartitions("batch", "__pos").drop("__pos")
              .write.partitionBy("batch").options(**AS_GIVEN, sep=sep))
    replace_folder(df.sparkSession, folder, writer.csv)
    return batched
