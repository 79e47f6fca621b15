"""Value standardization: synonym mapping, unit conversion, defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_values(
    value: Column | str,
    synonyms: Mapping[str, Sequence[str]],
    default: str,
    fold_case: bool = True,
) -> Column:
    """Map each synonym to its standard value, everything else to ``default``.

    ``synonyms`` maps a standard value to the texts that mean it. With
    ``fold_case`` the text is upper-cased before the lookup but not trimmed, so
    a padded value falls to the default. Null falls to the default too.
    """
    v = _col(value)
    key = F.upper(v) if fold_case else v
    expr = None
    for standard, texts in synonyms.items():
        cond = key.isin(list(texts))
        expr = F.when(cond, F.lit(standard)) if expr is None else expr.when(cond, F.lit(standard))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def unit_divisor(unit: Column | str, divisors: Mapping[str, float | int]) -> Column:
    """Divisor that brings a reading in ``unit`` to the base unit; 1 otherwise.

    Units compare as exact text, so ``L`` converts and ``l`` does not.
    """
    u = _col(unit)
    expr = None
    for name, div in divisors.items():
        cond = u == F.lit(name)
        expr = F.when(cond, F.lit(div)) if expr is None else expr.when(cond, F.lit(div))
    if expr is None:
        return F.lit(1)
    return expr.otherwise(F.lit(1))


def convert_unit(value: Column, unit: Column | str, divisors: Mapping[str, float | int]) -> Column:
    """``value`` divided by the divisor of ``unit`` (see ``unit_divisor``)."""
    return value / unit_divisor(unit, divisors)


def blank_defaulted(value: Column | str, blanks: Sequence[str] = ("",)) -> Column:
    """True when ``value`` is null or exactly one of ``blanks``; never null."""
    v = _col(value)
    return v.isNull() | v.isin(list(blanks))


def default_with_flag(
    value: Column | str, default: str, blanks: Sequence[str] = ("",)
) -> tuple[Column, Column]:
    """The value with null or blank replaced by ``default``, and a flag that
    records where that happened. Nothing is trimmed: a single space is kept."""
    v = _col(value)
    flag = blank_defaulted(v, blanks)
    return F.when(flag, F.lit(default)).otherwise(v), flag
