"""Reshaping: unpivot contact columns, pivot ranked values into slots, pack lists per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unpivot_contacts(
    df: DataFrame,
    columns: Sequence[str],
    value_name: str = "Dato_Contacto",
    keep: Column | None = None,
    drop_columns: bool = True,
    clean=None,
) -> DataFrame:
    """One row per contact column of each input row.

    `clean` maps a raw cell to the value to emit (NULL drops it) and runs before the
    explode, so empty slots never become rows; without it NULL cells survive for a later
    filter. `keep` is an optional extra predicate on the emitted value.
    """
    cells = F.array(*[F.col(c) for c in columns])
    if clean is not None:
        cells = F.filter(F.transform(cells, clean), lambda x: x.isNotNull())
    if keep is not None:
        cells = F.filter(cells, keep)
    out = df.withColumn(value_name, F.explode(cells))
    return out.drop(*columns) if drop_columns else out


def pivot_slots(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    width: int,
    prefix: str,
    empty: str = "",
) -> DataFrame:
    """Long to wide: the key's distinct values in ascending order fill `prefix1..prefixN`.

    Values past `width` are dropped and unused slots hold `empty`. A key whose values are all
    NULL keeps its row, with every slot empty. Distinct values are
    found with an aggregate and ranked with a group limit, so no task ever collects more
    than `width` values per key whatever the key's size.
    """
    distinct = df.select(*keys, value).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_last())
    ranked = distinct.withColumn("__slot", F.row_number().over(w)).where(F.col("__slot") <= width)
    packed = ranked.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("__slot", value))).alias("__vals")
    )
    slots = [
        F.coalesce(F.get(F.col("__vals"), i).getField(value), F.lit(empty)).alias(f"{prefix}{i + 1}")
        for i in range(width)
    ]
    return packed.select(*keys, *slots)


def chunk_slots(df: DataFrame, slot_columns: Sequence[str], size: int, out_names: Sequence[str],
                chunk_col: str = "chunk") -> DataFrame:
    """Split N slot columns into rows of `size` consecutive slots (chunk 0, 1, ...)."""
    n_chunks = (len(slot_columns) + size - 1) // size
    chunks = F.array(*[
        F.struct(*[
            (F.col(slot_columns[i * size + j]) if i * size + j < len(slot_columns) else F.lit(None).cast("string"))
            .alias(out_names[j])
            for j in range(size)
        ])
        for i in range(n_chunks)
    ])
    return (
        df.select("*", F.posexplode(chunks).alias(chunk_col, "__chunk"))
        .select(*[c for c in df.columns if c not in slot_columns], chunk_col, "__chunk.*")
    )


def list_by_key(df: DataFrame, key: str, value: str, out: str, sep: str = ";", suffix: str = "_") -> DataFrame:
    """Each key's distinct non-empty values, each followed by `suffix`, sorted and joined."""
    distinct = (
        df.select(key, value)
        .where(F.col(value).isNotNull() & (F.col(value) != ""))
        .distinct()
    )
    return distinct.groupBy(key).agg(
        F.array_join(F.sort_array(F.collect_list(F.concat(F.col(value), F.lit(suffix)))), sep).alias(out)
    )
