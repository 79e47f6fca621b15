"""Billing datasets: bronze extract rows to account dimension, isolated
personal data, validated transactions, quarantines and a zone summary.

Each function takes DataFrames and returns a lazy DataFrame, so the same
definitions serve a batch refresh, a test and an ad-hoc query. The order of
the quality rules matters: a row carries the first rule it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import convert_unit, map_values, parse_decimal, parse_number
from sluice.operators import (
    expectation_report,
    flag_latest,
    keep_latest,
    rejected_rows,
    tag_first_failure,
    valid_rows,
)
from sluice.operators.quality import REASON

# Landed-extract tables that feed the billing bronze table.
BILLING_TABLES = ("billing_extract", "billing_extract_v2")

# Columns of the billing bronze table, as the extract header names them.
EXTRACT_COLUMNS = (
    "bill_no",
    "account_id",
    "meter_id",
    "service_zone",
    "customer_name",
    "address",
    "contact_number",
    "billing_period",
    "amount_billed",
    "payment_status",
    "consumption_value",
    "consumption_unit",
    "read_date",
    "previous_reading",
    "current_reading",
    "remarks",
    "tariff",
)
BRONZE_COLUMNS = EXTRACT_COLUMNS + ("line_no", "_source_file", "_ingest_ts")

# Personal columns: they live only in the personal-data table.
PII_COLUMNS = ("customer_name", "address", "contact_number")

# "Latest" is the greatest load time, then file path, then line: a total
# order, so the winner never depends on partitioning or arrival order.
LATEST_ORDER = ("_ingest_ts", "_source_file", "line_no")

# Payment status synonyms (compared upper-cased, not trimmed); anything else,
# null included, is overdue.
PAYMENT_STATUS_SYNONYMS = {"PAID": ["PAID"], "PENDING": ["PEND", "PENDING"]}
PAYMENT_STATUS_DEFAULT = "OVERDUE"

# Divisors that bring a consumption reading to cubic metres, by exact unit text.
UNIT_DIVISORS = {"L": 1000}

MISSING_ACCOUNT = "missing_account_id"
MISSING_PERIOD = "missing_billing_period"
DUPLICATE_PERIOD = "duplicate_account_period"


def expectations() -> dict[str, Column]:
    """Warn-only expectations on the transactions: measured, never enforced."""
    return {"no_negative_consumption": F.col("consumption_value_m3") >= 0}


COMMENTS = {
    "billing_raw": "Billing extract rows as landed, all text, with load time and source file.",
    "dim_customer_account": "One row per account: latest meter and service zone. No personal data.",
    "pii_customer": "Current name, address and contact of each account. Contact numbers are masked on read for readers outside the privileged group.",
    "reject_customer_raw": "Bronze billing rows without an account id. No personal columns; trace them through _source_file.",
    "billing_transaction": "Billing fact, one row per account and period: status standardized, consumption in m3, negative readings flagged but kept.",
    "reject_billing_transaction": "Rows with an account but a missing period, or superseded by a later row for the same account and period.",
    "fct_consumption_billing": "Consumption and billing by service zone and period; suspect_reading_count counts negative readings.",
}


def account_validated(bronze: DataFrame) -> DataFrame:
    """Every bronze row, tagged ``missing_account_id`` when it has no account.

    Only null fails: an id with a trailing space is a different, valid id.
    """
    return tag_first_failure(bronze, [(MISSING_ACCOUNT, F.col("account_id").isNull())])


def dim_customer_account(validated: DataFrame) -> DataFrame:
    """Latest meter and zone per account, over rows that have an account
    (a row without a period still counts)."""
    return keep_latest(
        valid_rows(validated), ["account_id"], LATEST_ORDER, ["meter_id", "service_zone"]
    )


def pii_rows(validated: DataFrame) -> DataFrame:
    """Personal columns and load time of rows that have an account."""
    return valid_rows(validated).select(
        "_source_file", "line_no", "account_id", *PII_COLUMNS, "_ingest_ts"
    )


def pii_customer(validated: DataFrame) -> DataFrame:
    """Current personal data per account: values of its latest row."""
    return keep_latest(
        valid_rows(validated), ["account_id"], LATEST_ORDER, [*PII_COLUMNS, "_ingest_ts"]
    )


def reject_customer_raw(validated: DataFrame, rejected_at: Column | None = None) -> DataFrame:
    """Quarantine of rows without an account, without personal columns."""
    return rejected_rows(
        validated, ["meter_id", "service_zone", "billing_period"], rejected_at=rejected_at
    )


def billing_validated(validated: DataFrame) -> DataFrame:
    """Rows with an account, tagged by the first failed transaction rule:
    missing period, then superseded by a later row of the same account and
    period (periods compare as exact text)."""
    flagged = flag_latest(
        valid_rows(validated).drop(REASON), ["account_id", "billing_period"], LATEST_ORDER
    )
    return tag_first_failure(
        flagged,
        [
            (MISSING_PERIOD, F.col("billing_period").isNull()),
            (DUPLICATE_PERIOD, ~F.col("_is_latest")),
        ],
    ).drop("_is_latest")


def payment_status_clean(status: Column | str = "payment_status") -> Column:
    return map_values(status, PAYMENT_STATUS_SYNONYMS, PAYMENT_STATUS_DEFAULT)


def consumption_m3(
    value: Column | str = "consumption_value", unit: Column | str = "consumption_unit"
) -> Column:
    """Reading as a number in m3; null when the reading is not a number."""
    return convert_unit(parse_number(value), unit, UNIT_DIVISORS)


def billing_transaction(validated_tx: DataFrame) -> DataFrame:
    """Accepted transactions: one per account and period."""
    return _as_transactions(valid_rows(validated_tx))


def latest_transactions(bronze: DataFrame) -> DataFrame:
    """The accepted transactions straight from bronze rows: the latest of each
    account and period, in one aggregation. Repeated rows change nothing."""
    keys = ["account_id", "billing_period"]
    values = ["service_zone", "amount_billed", "payment_status", "consumption_value", "consumption_unit"]
    return _as_transactions(keep_latest(bronze.dropna(subset=keys), keys, LATEST_ORDER, values))


def billing_summary_history(bronze: DataFrame) -> DataFrame:
    """The zone-by-period summary as it stood after each month in which rows landed.

    The last row of each account and period within a month counts from that month
    until the month of the next one. Rows that count over the same months are summed
    first, so what is repeated for every month are sums, not transactions.
    """
    landed = F.trunc(F.to_utc_timestamp("_ingest_ts", F.current_timezone()), "month")
    bronze = bronze.withColumn("since", landed)
    months = bronze.select(F.col("since").alias("as_of")).distinct()
    keys = ["account_id", "billing_period", "since"]
    values = ["service_zone", "amount_billed", "payment_status", "consumption_value", "consumption_unit"]
    versions = keep_latest(bronze.dropna(subset=keys[:2]), keys, LATEST_ORDER, values)
    until = F.lead("since").over(Window.partitionBy("account_id", "billing_period").orderBy("since"))
    spans = _as_transactions(versions.withColumn("until", until), "since", "until")
    sums = fct_consumption_billing(spans, "since", "until")
    month = F.expr("INTERVAL 1 MONTH")
    last = F.coalesce(F.col("until") - month, months.agg(F.max("as_of")).scalar()).cast("date")
    stood = sums.withColumn("as_of", F.explode(F.sequence("since", last, month))).join(months, "as_of", "left_semi")
    measures = [c for c in sums.columns if c not in ("service_zone", "billing_period", "since", "until")]
    return stood.groupBy(F.date_format("as_of", "yyyy-MM").alias("as_of_month"), "service_zone", "billing_period").agg(
        *[F.sum(c).alias(c) for c in measures]
    )


def _as_transactions(accepted: DataFrame, *more: str) -> DataFrame:
    m3 = consumption_m3()
    return accepted.select(
        "account_id",
        "billing_period",
        "service_zone",
        "amount_billed",
        payment_status_clean().alias("payment_status_clean"),
        m3.alias("consumption_value_m3"),
        (m3 < 0).alias("is_suspect_reading"),
        *more,
    )


def reject_billing_transaction(
    validated_tx: DataFrame, rejected_at: Column | None = None
) -> DataFrame:
    """Quarantine of rows with a missing period or a superseded version."""
    return rejected_rows(
        validated_tx,
        ["account_id", "billing_period", "service_zone", "amount_billed"],
        rejected_at=rejected_at,
    )


def money_sum(text: Column | str) -> Column:
    """Sum of amounts given as text, as a double: exact for amounts that fit a
    decimal, so that their order does not matter; the others are added as
    doubles. Text that is not a number is skipped, null if none is."""
    exact = parse_decimal(text)
    sums = F.sum(exact).cast("double"), F.sum(F.when(exact.isNull(), parse_number(text)))
    return F.coalesce(sums[0] + sums[1], *sums)


def fct_consumption_billing(transactions: DataFrame, *more_keys: str) -> DataFrame:
    """Zone-by-period summary of the accepted transactions."""
    return transactions.groupBy("service_zone", "billing_period", *more_keys).agg(
        F.sum("consumption_value_m3").alias("total_consumption_m3"),
        money_sum("amount_billed").alias("total_billed"),
        F.count_if(F.col("payment_status_clean") == "OVERDUE").alias("overdue_accounts"),
        F.count(F.lit(1)).alias("total_accounts"),
        F.sum(F.col("is_suspect_reading").cast("bigint")).alias("suspect_reading_count"),
    )


def no_negative_consumption_report(transactions: DataFrame) -> DataFrame:
    """Warn-only expectation on the transactions: passed, failed, unknown."""
    return expectation_report(transactions, expectations())
