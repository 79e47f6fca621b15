"""Personal-data separation and per-reader masking.

Masks are projections evaluated when a table is read; stored data is never
altered. They decide what a reader sees, but they are not an access control
boundary: whoever can read the stored files can read the values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_sensitive(
    df: DataFrame, key: Sequence[str], sensitive: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Allow-list projections sharing ``key``: the columns without the
    sensitive ones, and the key with only the sensitive ones."""
    public = [c for c in df.columns if c not in set(sensitive)]
    return df.select(*public), df.select(*key, *sensitive)


def is_member(groups: DataFrame, user: Column | str, group: str) -> Column:
    """Boolean scalar subquery: does ``groups`` (user, group_name) hold a row
    for ``user`` in ``group``? Names compare as exact text.

    It is evaluated once per query at read time, so the answer follows the
    membership table as it is then.
    """
    u = F.lit(user) if isinstance(user, str) else user
    hit = groups.where((F.col("user") == u) & (F.col("group_name") == F.lit(group)))
    return hit.select(F.count(F.lit(1)) > 0).scalar()


def masked(
    df: DataFrame,
    policies: Mapping[str, Callable[[Column], Column]],
    privileged: Column,
) -> DataFrame:
    """``df`` with each column in ``policies`` passed through its mask unless
    ``privileged`` is true. Column order is kept."""
    cols = []
    for c in df.columns:
        if c in policies:
            cols.append(F.when(privileged, F.col(c)).otherwise(policies[c](F.col(c))).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
