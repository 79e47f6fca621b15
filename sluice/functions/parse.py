"""Text-to-value parsers that return null instead of failing.

Extract files carry numbers and dates as free text. A value that does not
parse must become null so that the quality rules can quarantine it, whatever
the session's ANSI setting; hence ``try_cast`` / ``try_to_date`` guarded by an
explicit pattern of what counts as a number.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# What counts as a number: optionally space-padded, optionally signed decimal
# or scientific notation. Thousands separators, words, `NaN`, `Infinity` and
# Java-style suffixes such as `1d` are not numbers.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *(?![\s\S])"

# Default pattern for pulling an amount out of free text: the first maximal
# run of digits and dots ("SGD 1,250.00" gives "1").
FIRST_RUN_PATTERN = r"[\d.]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(text: Column | str) -> Column:
    """True when ``text`` is a number by ``NUMBER_PATTERN``; null for null."""
    return _col(text).rlike(NUMBER_PATTERN)


def parse_number(text: Column | str) -> Column:
    """Text to double; null when the text is null or not a number."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_decimal(text: Column | str, precision: int = 28, scale: int = 12) -> Column:
    """Text to an exact decimal, for money that must add up independently of
    how rows are partitioned; null when not a number (or out of range)."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def extract_first_run(text: Column | str, pattern: str = FIRST_RUN_PATTERN) -> Column:
    """First match of ``pattern`` in ``text``; empty string when none."""
    return F.regexp_extract(_col(text), pattern, 0)


def extract_number(text: Column | str, pattern: str = FIRST_RUN_PATTERN) -> Column:
    """Number found by ``pattern`` inside free text, read by ``parse_number``."""
    return parse_number(extract_first_run(text, pattern))


def parse_date(text: Column | str, fmt: str) -> Column:
    """Strictly parse a date by a ``java.time`` pattern such as ``dd/MM/yyyy``.

    Every part must have the pattern's width and the date must exist; otherwise
    null. The parser alone would take a sign and a longer year.
    """
    t = _col(text)
    return F.when(F.char_length(t) == len(fmt), F.try_to_date(t, fmt))


def parse_written_date(text: Column | str, formats: Sequence[str]) -> Column:
    """A real date written in one of ``formats``, where month and day may have one
    digit and the year has four; else null."""
    t = _col(text)
    found = []
    for fmt in formats:
        short = fmt.replace("MM", "M").replace("dd", "d")
        shape = re.sub("[Md]", "[0-9]{1,2}", short.replace("yyyy", "[0-9]{4}"))
        found.append(F.when(t.rlike(rf"\A{shape}\z"), F.try_to_date(t, short)))
    return F.coalesce(*found)


def first_amount(text: Column | str) -> Column:
    """The first number in free text, negative if a minus sign stands directly
    before it; commas are thousands separators. Null when there is none."""
    return parse_number(F.regexp_extract(F.replace(_col(text), F.lit(",")), r"-?[0-9]+(\.[0-9]+)?", 0))
