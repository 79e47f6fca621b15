"""Governance queries over the membership table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import billing as billing_plan
from sluice.plans import governance as plan
from sluice.queries import billing
from sluice.session import scratch_dir
from sluice.sources.landed import read_table

SUMMARIES = ("fct_consumption_billing", "fct_spend")
# Who may read what unless the caller says otherwise: engineers every table,
# analysts the summaries and the masked personal data.
READERS = {
    "data_engineers": (
        "billing_raw", "erp_invoice_raw", "contractor_a_raw", "contractor_b_raw", "contractor_c_raw",
        "dim_customer_account", "pii_customer", "billing_transaction", "reject_customer_raw",
        "reject_billing_transaction", "invoice_header", "invoice_line_item", "dim_vendor",
        "contractor_workorder", "reject_invoice", "reject_contractor_workorder", *SUMMARIES,
    ),
    "data_analysts": (*SUMMARIES, "pii_customer"),
    "pii_data_reader": ("pii_customer",),
}


def _grants(spark: SparkSession, policy: Mapping[str, Sequence[str]]) -> DataFrame:
    return spark.createDataFrame([(g, t) for g, tables in policy.items() for t in tables], "group_name string, table_name string")


def access_review(spark: SparkSession, tables_dir: str, policy: Mapping[str, Sequence[str]] = READERS) -> DataFrame:
    """Who can read which table through which groups, and who sees contact
    numbers unmasked, under a policy of tables by group."""
    return plan.effective_access(read_table(spark, tables_dir, "reader_groups"), _grants(spark, policy))


def governance_apply(
    spark: SparkSession, tables_dir: str, policy: Mapping[str, Sequence[str]] = READERS, database: str = "governed"
) -> DataFrame:
    """Store the personal-data table and the memberships in ``database``, mask contact
    numbers in its view ``pii_customer_masked``, comment the table, and return
    who may read what. Tables of other databases are left alone."""
    folder = scratch_dir(spark, "governance")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, rows in (("pii_customer", billing.pii_customer(spark, tables_dir)), ("reader_groups", read_table(spark, tables_dir, "reader_groups"))):
        rows.write.mode("overwrite").option("path", f"{folder}/{name}").saveAsTable(f"`{database}`.{name}")
    pii, view, groups = (f"`{database}`.{name}" for name in ("pii_customer", "pii_customer_masked", "reader_groups"))
    return plan.apply_governance(spark, groups, _grants(spark, policy), pii, view, {pii: billing_plan.COMMENTS["pii_customer"]})
