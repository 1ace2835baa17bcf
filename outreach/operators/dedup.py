"""Deterministic de-duplication and top-n per key.

"Keep the lowest row" is written as a grouped `min` over a struct whose leading fields are
the ordering columns. That is an aggregate, so Spark combines rows on the map side before
the shuffle: a key holding a third of all rows still sends one row per map task, where a
`row_number` window would ship every row of the hot key to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_fields(order: Sequence[str | Column], nulls_last: bool) -> list[Column]:
    fields: list[Column] = []
    for i, c in enumerate(order):
        col = F.col(c) if isinstance(c, str) else c
        if nulls_last:
            fields.append(col.isNull().alias(f"__n{i}"))
        fields.append(col.alias(f"__o{i}"))
    return fields


def keep_lowest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column] | None = None,
    nulls_last: bool = True,
) -> DataFrame:
    """One row per key: the row lowest by `order`, then by all remaining columns.

    `order` defaults to every non-key column in table order, which makes the choice
    independent of partitioning and input order. NULLs sort last unless told otherwise.
    """
    order = list(order) if order is not None else []
    order_names = [o for o in order if isinstance(o, str)]
    full_order = list(order) + [c for c in df.columns if c not in keys and c not in order_names]
    fields = _order_fields(full_order, nulls_last)
    # Columns already carried as sort fields are not repeated in the payload.
    position = {c: i for i, c in enumerate(full_order) if isinstance(c, str)}
    extra = [c for c in df.columns if c not in keys and c not in position]
    packed = F.struct(*fields, F.struct(*[F.col(c) for c in extra]).alias("__row"))
    out_cols = [
        F.col(f"__best.__o{position[c]}").alias(c) if c in position else F.col(f"__best.__row.{c}").alias(c)
        for c in df.columns if c not in keys
    ]
    return (
        df.groupBy(*keys)
        .agg(F.min(packed).alias("__best"))
        .select(*[F.col(k) for k in keys], *out_cols)
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..n within each key by `order` (row_number); the rank is kept.

    Spark plans the `rank <= n` filter as a group limit that also runs before the shuffle,
    so at most n rows per key and map task cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
