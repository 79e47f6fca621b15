"""Column-level helpers: parsing, value standardization and masking.

Every helper returns a built-in Spark ``Column`` expression, so the work stays
inside whole-stage code generation and never calls back into Python per row.
"""

from sluice.functions.parse import (
    NUMBER_PATTERN,
    extract_first_run,
    extract_number,
    is_number,
    parse_date,
    parse_decimal,
    parse_number,
)
from sluice.functions.values import (
    blank_defaulted,
    convert_unit,
    default_with_flag,
    map_values,
    unit_divisor,
)
from sluice.functions.mask import mask_tail

__all__ = [
    "NUMBER_PATTERN",
    "blank_defaulted",
    "convert_unit",
    "default_with_flag",
    "extract_first_run",
    "extract_number",
    "is_number",
    "map_values",
    "mask_tail",
    "parse_date",
    "parse_decimal",
    "parse_number",
    "unit_divisor",
]
