"""Data-quality and analysis reports over the billing datasets.

These answer the questions the billing job raises: what each landed file
contributed, which rows were copies or corrections, what the standardization
did to raw values, and how accounts and zones behave over time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import is_number, parse_number, unit_divisor
from sluice.operators import keep_latest
from sluice.operators.quality import REASON
from sluice.plans.billing import (
    DUPLICATE_PERIOD,
    LATEST_ORDER,
    MISSING_ACCOUNT,
    MISSING_PERIOD,
    UNIT_DIVISORS,
    billing_validated,
    dim_customer_account,
    money_sum,
    payment_status_clean,
)

# A billing period written as yyyy-MM with a real month.
MONTH_PERIOD_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"

LINEAGE_COLUMNS = ("_source_file", "_ingest_ts", "line_no")


def billing_load_audit(account_validated: DataFrame) -> DataFrame:
    """Per landed file: bronze rows, rows per reject reason, accepted rows.

    The account rule tags rows without an account; the transaction rules tag
    the others; each row has exactly one outcome, so the counts add up.
    """
    no_account = account_validated.where(F.col(REASON).isNotNull()).select(
        "_source_file", "_ingest_ts", REASON
    )
    with_account = billing_validated(account_validated).select("_source_file", "_ingest_ts", REASON)
    outcomes = no_account.unionByName(with_account)
    reason = F.col(REASON)
    return outcomes.groupBy("_source_file").agg(
        F.max("_ingest_ts").alias("_ingest_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(reason == MISSING_ACCOUNT).alias("missing_account_id"),
        F.count_if(reason == MISSING_PERIOD).alias("missing_billing_period"),
        F.count_if(reason == DUPLICATE_PERIOD).alias("duplicate_account_period"),
        F.count_if(reason.isNull()).alias("accepted"),
    )


def billing_exact_duplicates(bronze: DataFrame) -> DataFrame:
    """Contents (all columns but lineage) that occur in two or more bronze rows."""
    content = [c for c in bronze.columns if c not in LINEAGE_COLUMNS]
    groups = bronze.groupBy(*content).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("_ingest_ts").alias("first_ingest_ts"),
        F.max("_ingest_ts").alias("last_ingest_ts"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "bill_no", "account_id", "billing_period", "copies", "first_ingest_ts", "last_ingest_ts"
    )


def billing_corrections(bronze: DataFrame) -> DataFrame:
    """Account-period pairs billed more than once: how many rows and distinct
    versions, and the amount of the latest row."""
    rows = bronze.where(F.col("account_id").isNotNull() & F.col("billing_period").isNotNull())
    version = F.struct("amount_billed", "payment_status", "consumption_value", "consumption_unit")
    latest = F.struct(*[F.col(c) for c in LATEST_ORDER], F.col("amount_billed").alias("amount"))
    groups = rows.groupBy("account_id", "billing_period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(version).alias("versions"),
        F.max(latest).getField("amount").alias("latest_amount"),
        F.min("_ingest_ts").alias("first_ingest_ts"),
        F.max("_ingest_ts").alias("last_ingest_ts"),
    )
    return groups.where(F.col("rows") >= 2)


def suspect_readings(transactions: DataFrame) -> DataFrame:
    """Accepted transactions with a negative reading in m3."""
    return transactions.where(F.col("is_suspect_reading")).select(
        "account_id", "billing_period", "service_zone", "consumption_value_m3", "payment_status_clean"
    )


def unparseable_amounts(transactions: DataFrame) -> DataFrame:
    """Accepted transactions whose billed amount is text but not a number."""
    amount = F.col("amount_billed")
    return transactions.where(amount.isNotNull() & ~is_number(amount)).select(
        "account_id", "billing_period", "service_zone", "amount_billed"
    )


def _accepted(validated_tx: DataFrame) -> DataFrame:
    return validated_tx.where(F.col(REASON).isNull())


def payment_status_profile(validated_tx: DataFrame) -> DataFrame:
    """Each raw status text among accepted rows, what it became, and how often."""
    counts = _accepted(validated_tx).groupBy("payment_status").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "payment_status", payment_status_clean("payment_status").alias("payment_status_clean"), "rows"
    )


def consumption_unit_profile(validated_tx: DataFrame) -> DataFrame:
    """Each raw unit among accepted rows: its divisor, rows, failed and
    negative readings."""
    reading = parse_number("consumption_value")
    counts = _accepted(validated_tx).groupBy("consumption_unit").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(reading.isNull()).alias("unparseable"),
        F.count_if(reading < 0).alias("negative"),
    )
    return counts.select(
        "consumption_unit",
        unit_divisor("consumption_unit", UNIT_DIVISORS).cast("bigint").alias("divisor"),
        "rows",
        "unparseable",
        "negative",
    )


def account_billing_history(transactions: DataFrame) -> DataFrame:
    """Per account: periods billed, first and last, totals and overdue periods."""
    return transactions.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("periods"),
        F.min("billing_period").alias("first_period"),
        F.max("billing_period").alias("last_period"),
        money_sum("amount_billed").alias("total_billed"),
        F.count_if(F.col("payment_status_clean") == "OVERDUE").alias("overdue_periods"),
        F.sum("consumption_value_m3").alias("total_consumption_m3"),
    )


def _month(period: Column) -> Column:
    return F.to_date(F.concat(period, F.lit("-01")), "yyyy-MM-dd")


def account_period_gaps(transactions: DataFrame) -> DataFrame:
    """Months without an accepted bill between an account's first and last
    month; periods not written yyyy-MM are ignored."""
    billed = (
        transactions.where(F.col("billing_period").rlike(MONTH_PERIOD_PATTERN))
        .select("account_id", _month(F.col("billing_period")).alias("month"))
    )
    spans = billed.groupBy("account_id").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    expected = spans.where(F.col("hi") > F.col("lo")).select(
        "account_id",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    missing = expected.join(billed, ["account_id", "month"], "left_anti")
    return missing.select("account_id", F.date_format("month", "yyyy-MM").alias("missing_period"))


def dim_customer_account_as_of(account_validated: DataFrame, as_of: Column) -> DataFrame:
    """The account dimension as it stood at ``as_of``: only rows loaded by then."""
    return dim_customer_account(account_validated.where(F.col("_ingest_ts") <= as_of))


def account_history(bronze: DataFrame) -> DataFrame:
    """Meter and zone of every account over time: one row for each unbroken run of
    equal states, from when it was loaded until the next state was.

    Loads are reduced to their latest row first, so an account's window holds one
    row for each time at which it was loaded.
    """
    state = ["meter_id", "service_zone"]
    loads = keep_latest(bronze.where("account_id is not null"), ["account_id", "_ingest_ts"], ["_source_file", "line_no"], state)
    order = Window.partitionBy("account_id").orderBy("_ingest_ts")
    now = F.struct(*state)
    starts = loads.withColumn("_before", F.lag(now).over(order)).where(~now.eqNullSafe(F.col("_before")))
    until = F.lead("_ingest_ts").over(order)
    return starts.select(
        "account_id", F.col("_ingest_ts").alias("valid_from"), until.alias("valid_to"), *state, until.isNull().alias("is_current")
    )


def meter_changes(bronze: DataFrame) -> DataFrame:
    """Accounts billed under two or more meters, with each meter's first and
    last load time."""
    rows = bronze.where(F.col("account_id").isNotNull() & F.col("meter_id").isNotNull())
    per_meter = rows.groupBy("account_id", "meter_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_ingest_ts").alias("first_ingest_ts"),
        F.max("_ingest_ts").alias("last_ingest_ts"),
    )
    meters = per_meter.groupBy("account_id").agg(F.count(F.lit(1)).alias("meters"))
    return per_meter.join(meters.where(F.col("meters") >= 2), "account_id").select(
        "account_id", "meter_id", "rows", "first_ingest_ts", "last_ingest_ts", "meters"
    )


def approx_distinct_meters_by_zone(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct meters per zone and period, from
    mergeable HyperLogLog++ sketches (relative standard deviation ``rsd``)."""
    rows = bronze.where(F.col("account_id").isNotNull() & F.col("billing_period").isNotNull())
    return rows.groupBy("service_zone", "billing_period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("meter_id", rsd).alias("meters"),
    )


def consumption_quantiles_by_zone(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of m3 readings per zone and
    period, from mergeable quantile summaries (rank error about 1/accuracy)."""
    rows = transactions.where(F.col("consumption_value_m3").isNotNull())
    q = F.percentile_approx("consumption_value_m3", [0.5, 0.95], accuracy)
    return (
        rows.groupBy("service_zone", "billing_period")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "service_zone",
            "billing_period",
            "readings",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
        )
    )
