"""DataFrame-to-DataFrame operators that the billing and finance jobs compose."""

from sluice.operators.dedup import drop_copies, flag_latest, keep_latest
from sluice.operators.graph import components_by_shared_key
from sluice.operators.privacy import is_member, masked, split_sensitive
from sluice.operators.quality import (
    expectation_report,
    first_failure,
    observe_expectations,
    rejected_rows,
    split_quarantine,
    tag_first_failure,
    valid_rows,
)
from sluice.operators.reshape import conform, explode_records, union_all

__all__ = [
    "components_by_shared_key",
    "conform",
    "drop_copies",
    "expectation_report",
    "explode_records",
    "first_failure",
    "flag_latest",
    "is_member",
    "keep_latest",
    "masked",
    "observe_expectations",
    "rejected_rows",
    "split_quarantine",
    "split_sensitive",
    "tag_first_failure",
    "union_all",
    "valid_rows",
]
