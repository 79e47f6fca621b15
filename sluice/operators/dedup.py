"""Deterministic "latest row per key" operators.

Both operators order rows by a tuple of columns, greatest first, and are
written as aggregations rather than windows: ``max(struct(...))`` is combined
map-side before the shuffle, so a key that holds a large share of all rows
(a bulk account with thousands of meters) is reduced to one row per input
partition instead of being sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order_by: Sequence[str], values: Sequence[str] = ()) -> Column:
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)]
    fields += [F.col(c).alias(f"_v{i}") for i, c in enumerate(values)]
    return F.struct(*fields)


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """One row per distinct ``keys`` (null is a key value): ``columns`` of the
    row with the greatest ``order_by`` tuple.

    Give ``order_by`` a total order (for example load time, then file, then
    line) so that the winner does not depend on partitioning. Null order
    values rank below every other value.
    """
    packed = _order_struct(order_by, columns)
    latest = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return latest.select(
        *keys, *[F.col("_latest").getField(f"_v{i}").alias(c) for i, c in enumerate(columns)]
    )


def flag_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag: str = "_is_latest",
) -> DataFrame:
    """Every row of ``df`` plus ``flag``: true for the row with the greatest
    ``order_by`` tuple among rows sharing ``keys`` (null equals null), false
    for the rows it supersedes.

    The latest order tuple per key is aggregated with map-side combining and
    joined back on the keys; a hot key is then a skewed join partition, which
    adaptive execution splits, rather than one huge window partition.
    """
    order = _order_struct(order_by)
    renamed = [f"_k{i}" for i in range(len(keys))]
    latest = df.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).agg(
        F.max(order).alias("_latest_order")
    )
    cond = [df[k].eqNullSafe(latest[r]) for k, r in zip(keys, renamed)]
    joined = df.join(latest, cond, "left")
    return joined.withColumn(
        flag, F.coalesce(order == F.col("_latest_order"), F.lit(False))
    ).drop("_latest_order", *renamed)


def drop_copies(df: DataFrame) -> DataFrame:
    """Remove rows that are exact copies of another row (file delivered twice).

    A plain ``distinct`` keeps the aggregation hash-based with map-side
    combining, so a large group of copies collapses before the shuffle.
    """
    return df.distinct()
