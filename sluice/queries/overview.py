"""Data-quality overview across the billing and finance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import union_all
from sluice.queries import billing, finance


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each quarantine table by reason."""
    rejects = {
        "reject_customer_raw": billing.reject_customer_raw(spark, tables_dir),
        "reject_billing_transaction": billing.reject_billing_transaction(spark, tables_dir),
        "reject_invoice": finance.reject_invoice(spark, tables_dir),
        "reject_contractor_workorder": finance.reject_contractor_workorder(spark, tables_dir),
    }
    reasons = union_all([df.select(F.lit(name).alias("reject_table"), "_dq_reason") for name, df in rejects.items()])
    return reasons.groupBy("reject_table", "_dq_reason").agg(F.count(F.lit(1)).alias("rows"))
