"""Billing queries over a folder of landed-extract tables.

Each function takes a session and the folder holding ``billing_extract`` and
``billing_extract_v2`` (and ``reader_groups`` for masked reads) and returns a
lazy DataFrame. Only ``billing_file_ingest`` writes: its bronze table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import is_member, masked
from sluice.functions import mask_tail
from sluice.plans import billing as plan
from sluice.plans import billing_models as models
from sluice.plans import billing_reports as reports
from sluice.session import scratch_dir
from sluice.sources.deliveries import csv_files, csv_rows, take_deliveries
from sluice.sources.files import FileFeed
from sluice.sources.landed import bronze_from_landed, read_table

PRIVILEGED_GROUP = "pii_data_reader"


# Extract columns that the transaction rules and their reports read.
TRANSACTION_INPUT = (
    "account_id", "billing_period", "service_zone", "amount_billed", "payment_status",
    "consumption_value", "consumption_unit",
)


def billing_bronze(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Bronze billing rows: both extract tables by column name, each landed
    (file, line) once, with lineage columns; only ``columns`` of the extract
    when given."""
    frames = [read_table(spark, tables_dir, t) for t in plan.BILLING_TABLES]
    bronze = bronze_from_landed(frames, columns=columns)
    keep = [c for c in plan.BRONZE_COLUMNS if columns is None or c in columns or c in plan.LATEST_ORDER]
    return bronze.select(*keep)


def _account_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.account_validated(billing_bronze(spark, tables_dir))


def _billing_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = billing_bronze(spark, tables_dir, TRANSACTION_INPUT)
    return plan.billing_validated(plan.account_validated(bronze))


def _transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.latest_transactions(_with_copies(spark, tables_dir, TRANSACTION_INPUT))


def billing_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing_bronze(spark, tables_dir)


def billing_header_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze values bound by column name across the two extract headers."""
    return billing_bronze(spark, tables_dir).select(
        "_source_file", "line_no", "account_id", "billing_period", "amount_billed",
        "consumption_unit", "tariff",
    )


def account_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = billing_bronze(spark, tables_dir, ("account_id", "billing_period"))
    return plan.account_validated(bronze).select(
        "_source_file", "line_no", "account_id", "billing_period", "_ingest_ts", "_dq_reason"
    )


def dim_customer_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.dim_customer_account(_account_validated(spark, tables_dir))


def pii_stream_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch equivalent of the personal-data stream: rows with an account."""
    bronze = billing_bronze(spark, tables_dir, ("account_id", *plan.PII_COLUMNS))
    return plan.pii_rows(plan.account_validated(bronze))


def pii_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch equivalent of the upserted personal-data table."""
    return plan.pii_customer(_account_validated(spark, tables_dir))


def reject_customer_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = billing_bronze(spark, tables_dir, ("account_id", "meter_id", "service_zone", "billing_period"))
    return plan.reject_customer_raw(plan.account_validated(bronze))


def billing_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _billing_validated(spark, tables_dir).select(
        "_source_file", "line_no", "account_id", "billing_period", "_ingest_ts", "_dq_reason"
    )


def billing_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _transactions(spark, tables_dir)


def reject_billing_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.reject_billing_transaction(_billing_validated(spark, tables_dir))


def fct_consumption_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.fct_consumption_billing(_transactions(spark, tables_dir))


def no_negative_consumption_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.no_negative_consumption_report(_transactions(spark, tables_dir))


def mask_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal-data table as a reader outside the privileged group sees it."""
    pii = pii_customer(spark, tables_dir)
    return pii.select(
        "account_id", "customer_name", "address", mask_tail("contact_number").alias("contact_number")
    )


def masked_pii_read(
    spark: SparkSession,
    tables_dir: str,
    reader: str | None = None,
    group: str = PRIVILEGED_GROUP,
) -> DataFrame:
    """Personal-data table as ``reader`` (by default the session's current
    user) sees it: clear contact numbers for members of ``group`` in
    ``reader_groups``, masked for everyone else."""
    pii = pii_customer(spark, tables_dir).select(
        "account_id", "customer_name", "address", "contact_number"
    )
    groups = read_table(spark, tables_dir, "reader_groups")
    who = F.current_user() if reader is None else F.lit(reader)
    return masked(pii, {"contact_number": mask_tail}, is_member(groups, who, group))


def billing_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = billing_bronze(spark, tables_dir, ("account_id", "billing_period"))
    return reports.billing_load_audit(plan.account_validated(bronze))


def billing_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.billing_exact_duplicates(billing_bronze(spark, tables_dir))


def billing_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.billing_corrections(billing_bronze(spark, tables_dir))


def suspect_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.suspect_readings(_transactions(spark, tables_dir))


def unparseable_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unparseable_amounts(_transactions(spark, tables_dir))


def payment_status_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_status_profile(_billing_validated(spark, tables_dir))


def consumption_unit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.consumption_unit_profile(_billing_validated(spark, tables_dir))


def account_billing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.account_billing_history(_transactions(spark, tables_dir))


def account_period_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.account_period_gaps(_transactions(spark, tables_dir))


def dim_customer_account_as_of(
    spark: SparkSession, tables_dir: str, as_of: datetime | str = "2024-01-01T00:00:00Z"
) -> DataFrame:
    ts = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)
    return reports.dim_customer_account_as_of(_account_validated(spark, tables_dir), ts)


def meter_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.meter_changes(billing_bronze(spark, tables_dir))


def approx_distinct_meters_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_meters_by_zone(billing_bronze(spark, tables_dir))


def consumption_quantiles_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.consumption_quantiles_by_zone(_transactions(spark, tables_dir))


def consumption_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monthly reading scored against the account's earlier months."""
    return models.new_reading_scores(_transactions(spark, tables_dir))


def consumption_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading scored against all of the account's readings."""
    return models.consumption_anomaly_scores(_transactions(spark, tables_dir))


def overdue_next_period(spark: SparkSession, tables_dir: str, hold_from: str = "2024-01") -> DataFrame:
    """Rows to train and test an overdue score on, from the district's bills."""
    district = read_table(spark, tables_dir, "billing_extract_district")
    bronze = bronze_from_landed([district], drop_file_copies=False, columns=TRANSACTION_INPUT)
    return models.overdue_next_period(plan.latest_transactions(bronze), hold_from)


def _with_copies(spark: SparkSession, tables_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Bronze rows for queries that a landed file's copies cannot change."""
    frames = [read_table(spark, tables_dir, t) for t in plan.BILLING_TABLES]
    return bronze_from_landed(frames, drop_file_copies=False, columns=columns)


def account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.account_history(_with_copies(spark, tables_dir, ("account_id", "meter_id", "service_zone")))


def billing_summary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.billing_summary_history(_with_copies(spark, tables_dir, TRANSACTION_INPUT))


def billing_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land delivered billing files in a bronze table and return its records."""
    table = scratch_dir(spark, "billing-files")
    records = csv_files(FileFeed("billing", ""))
    for batch in range(2):  # the second batch finds every path taken
        take_deliveries(read_table(spark, tables_dir, "billing_files"), table, batch, records)
    columns = [c for c in plan.EXTRACT_COLUMNS if c not in ("read_date", "previous_reading", "current_reading")]
    return csv_rows(spark, table, tuple(columns))


def overdue_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each account's next billed month is overdue."""
    return models.overdue_risk_scores(_transactions(spark, tables_dir))
