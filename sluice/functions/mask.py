"""Masking of personal data at read time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix shown in place of the hidden part of a masked contact number.
MASK_PREFIX = "XXXX"


def mask_tail(value: Column | str, keep: int = 4, prefix: str = MASK_PREFIX) -> Column:
    """``prefix`` followed by the last ``keep`` characters; null stays null.

    Characters are Unicode code points and spaces count, so ``"12"`` gives
    ``"XXXX12"`` and ``""`` gives ``"XXXX"``.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit(prefix), F.right(v, F.lit(keep)))
    )
