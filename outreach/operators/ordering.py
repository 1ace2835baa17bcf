"""Row positions, contiguous batches and sort keys without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_read_position(df: DataFrame, name: str = "source_row") -> DataFrame:
    """Number rows 1..n in read order (file order, then position in the file).

    Each scan partition is counted, the per-partition counts (one row per partition, so
    their size is bounded by the partition count, never by the data) become running offsets,
    and every row adds its position inside its partition. No task ever sees all rows.
    """
    tagged = df.withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__off", F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("__pid", F.coalesce(F.col("__off"), F.lit(0)).alias("__off"))
    in_part = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "__pid")
        .withColumn(name, (F.col("__off") + in_part + 1).cast("long"))
        .drop("__pid", "__mid", "__off")
    )


def ids_at(tagged: DataFrame, positions: Sequence[int], id_col: str) -> list[int]:
    """The `monotonically_increasing_id` in `id_col` of the rows at ascending `positions`, counted from 0 in read order.

    Only the number of rows in each partition comes to the caller.
    """
    counts = tagged.groupBy(F.shiftright(id_col, 33)).agg(F.min(id_col).alias("first"), F.count(F.lit(1)).alias("n"))
    found, before = [], 0
    for first, n in counts.orderBy("first").select("first", "n").collect():
        while len(found) < len(positions) and positions[len(found)] < before + n:
            found.append(first + positions[len(found)] - before)
        before += n
    return found


def contiguous_batches(df: DataFrame, position_col: str, n_batches: int, total: int | None = None,
                       batch_col: str = "batch") -> DataFrame:
    """Cut rows numbered 1..n by `position_col` into `n_batches` consecutive batches of
    `n // n_batches` rows (at least one); the last batch takes the remainder.

    `total` is the row count n; when not given it is counted with one aggregate.
    """
    if n_batches < 1:
        raise ValueError("n_batches must be at least 1")
    if total is None:
        total = df.count()
    size = max(1, total // n_batches)
    batch = F.least(F.floor((F.col(position_col) - 1) / F.lit(size)) + 1, F.lit(n_batches)).cast("int")
    return df.withColumn(batch_col, batch)


def with_file_position(df: DataFrame, name: str, each_file: bool = False) -> DataFrame:
    """Number the rows of a file scan 1..n by file path and place in the file; with `each_file`, from 1 in every file.

    Spark reads files in splits, in an order of its own. Rows are counted per split, whose number grows
    with the data only as that of tasks does; every row adds its place in the split to those before.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.file_block_start").alias("__start"),
                       F.monotonically_increasing_id().alias("__mid"))
    splits = tagged.groupBy("__file", "__start").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    before = (Window.partitionBy("__file") if each_file else Window).orderBy("__file", "__start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("__file", "__start", (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first") + 1).alias("__off"))
    return tagged.join(F.broadcast(offsets), ["__file", "__start"]).withColumn(
        name, F.col("__mid") + F.col("__off")).drop("__file", "__start", "__mid", "__off")
