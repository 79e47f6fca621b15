"""The governance job: run once the billing and finance silver tables exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import billing as billing_plan
from sluice.plans import finance as finance_plan
from sluice.plans.governance import PRIVILEGED_GROUP, apply_governance


def governance_job(
    spark: SparkSession,
    groups_table: str,
    grants: DataFrame,
    group: str = PRIVILEGED_GROUP,
    include_finance: bool = True,
) -> DataFrame:
    """Mask contact numbers of ``silver.pii_customer`` per reader (view
    ``silver.pii_customer_masked``), comment the silver and gold tables, and
    return who may read what under the policy ``grants`` (group_name, table_name).
    ``groups_table`` is the catalog table of memberships (user, group_name)."""
    comments = {
        f"silver.{name}": text
        for name, text in billing_plan.COMMENTS.items()
        if name not in ("billing_raw", "fct_consumption_billing")
    }
    comments["gold.fct_consumption_billing"] = billing_plan.COMMENTS["fct_consumption_billing"]
    if include_finance:
        for name in ("invoice_header", "dim_vendor", "contractor_workorder", "reject_invoice",
                     "reject_contractor_workorder"):
            comments[f"silver.{name}"] = finance_plan.COMMENTS[name]
        comments["gold.fct_spend"] = finance_plan.COMMENTS["fct_spend"]
    return apply_governance(
        spark, groups_table, grants, pii_table="silver.pii_customer", masked_view="silver.pii_customer_masked",
        comments=comments, group=group,
    )
