"""Reshaping: nested records to rows, and differently shaped feeds to one schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_records(
    df: DataFrame,
    array: str,
    fields: Mapping[str, str],
    keep: Sequence[str] = (),
    element: str = "_rec",
    outer: bool = False,
) -> DataFrame:
    """One row per element of ``array``; ``fields`` maps output names to
    dotted paths inside the element, ``keep`` carries parent columns along.

    Without ``outer`` a null or empty array yields no row, like ``explode``.
    """
    gen = F.explode_outer(array) if outer else F.explode(array)
    exploded = df.select(gen.alias(element), *keep)
    cols = []
    for name, path in fields.items():
        c = F.col(element)
        for part in path.split("."):
            c = c.getField(part)
        cols.append(c.alias(name))
    return exploded.select(*cols, *keep)


def conform(df: DataFrame, mapping: Mapping[str, Column]) -> DataFrame:
    """Project a feed onto a target schema: output column -> expression."""
    return df.select(*[expr.alias(name) for name, expr in mapping.items()])


def union_all(frames: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)
