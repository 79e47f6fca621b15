"""Scores learned from accepted billing transactions.

All are plain aggregations and windows, so they train and score in the same
distributed plans as the rest of the job. Transactions are one row per account
and period, so a window over an account holds its billed periods at most,
whatever the account's volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import parse_number
from sluice.operators import keep_latest

# Scale that makes the median absolute deviation estimate a normal
# distribution's standard deviation.
MAD_SCALE = 1.4826

# The least spread, as a share of the median and in m3: accounts that always
# read the same would otherwise have none, and no reading could stand out.
MIN_SPREAD_SHARE = 0.05
MIN_SPREAD_M3 = 0.1

# A billing period that names a month: yyyy-MM or yyyyMM.
MONTH_PATTERN = r"\A[0-9]{4}-?(0[1-9]|1[0-2])\z"


def monthly(transactions: DataFrame) -> DataFrame:
    """One row per account and ``month`` (yyyy-MM); other periods are left out.

    Where an account has both ways of writing a month, yyyy-MM counts.
    """
    period = F.col("billing_period")
    values = [c for c in transactions.columns if c not in ("account_id", "billing_period")]
    named = transactions.where(period.rlike(MONTH_PATTERN)).select(
        "account_id", F.concat(period.substr(1, 4), F.lit("-"), F.right(period, F.lit(2))).alias("month"),
        F.char_length(period).alias("_form"), *values,
    )
    return keep_latest(named, ["account_id", "month"], ["_form"], values)


def _spread(mad: Column, median: Column) -> Column:
    return MAD_SCALE * F.greatest(mad, MIN_SPREAD_SHARE * F.abs(median), F.lit(MIN_SPREAD_M3))


def consumption_anomaly_scores(transactions: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Every reading by its distance from the account's median reading, in
    spreads; an anomaly is more than ``threshold`` away."""
    account = Window.partitionBy("account_id")
    m3 = F.col("consumption_value_m3")
    readings = transactions.where(m3.isNotNull()).select(
        "account_id", "billing_period", "consumption_value_m3",
        F.count("*").over(account).alias("readings"), F.median(m3).over(account).alias("median_m3"),
    )
    mad = F.median(F.abs(m3 - F.col("median_m3"))).over(account)
    scored = readings.withColumn("spread_m3", _spread(mad, F.col("median_m3")))
    deviation = (m3 - F.col("median_m3")) / F.col("spread_m3")
    return scored.withColumn("deviation", deviation).withColumn("is_anomaly", F.abs("deviation") > threshold)


def _median(values: Column) -> Column:
    """Median of an array; null for an empty one."""
    ranked, n = F.array_sort(values), F.size(values)
    at = lambda i: F.get(ranked, F.floor(i).cast("int"))
    return (at((n - 1) / 2) + at(n / 2)) / 2


def new_reading_scores(transactions: DataFrame, threshold: float = 3.5, min_history: int = 3) -> DataFrame:
    """Every monthly reading against the account's earlier months only, as it
    would have been scored when it was new.

    ``robust_z`` is the distance from the earlier median in spreads, null with
    fewer than ``min_history`` earlier readings. An anomaly is negative or more
    than ``threshold`` away.
    """
    m3 = F.col("consumption_value_m3")
    before = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = monthly(transactions).where(m3.isNotNull()).select(
        "account_id", "month", "service_zone", "consumption_value_m3", F.collect_list(m3).over(before).alias("past")
    )
    known = known.withColumn("baseline_median", _median(F.col("past")))
    apart = F.transform("past", lambda x: F.abs(x - F.col("baseline_median")))
    known = known.withColumn("baseline_spread", _spread(_median(apart), F.col("baseline_median")))
    z = F.when(F.size("past") >= min_history, (m3 - F.col("baseline_median")) / F.col("baseline_spread"))
    return known.withColumn("robust_z", z).select(
        "account_id", "month", "service_zone", "consumption_value_m3", "baseline_median",
        F.when(F.size("past") > 0, F.col("baseline_spread")).alias("baseline_spread"),
        F.size("past").alias("history_readings"), "robust_z",
        ((m3 < 0) | F.coalesce(F.abs("robust_z") > threshold, F.lit(False))).alias("is_anomaly"),
    )


def overdue_next_period(transactions: DataFrame, hold_from: str = "2024-01") -> DataFrame:
    """Per account and month: whether the next billed month is overdue, with
    features of the months up to this one.

    Rows whose next month is ``hold_from`` or later are for testing a score. An
    account's last month has no next one: it is the row to score.
    """
    by_month = Window.partitionBy("account_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    overdue = F.col("payment_status_clean") == "OVERDUE"
    rows = monthly(transactions).select(
        "account_id", "month", F.lead("month").over(by_month).alias("next_month"),
        F.lead(overdue).over(by_month).alias("overdue_next"),
        F.count("*").over(so_far).alias("billed_months"),
        F.count_if(overdue).over(so_far).alias("overdue_months"),
        F.row_number().over(by_month).alias("_place"), overdue.alias("_overdue"),
        F.avg(parse_number("amount_billed")).over(so_far).alias("mean_billed"),
    )
    last_other = F.max(F.when(~F.col("_overdue"), F.col("_place"))).over(so_far)
    streak = (F.col("_place") - F.coalesce(last_other, F.lit(0))).cast("long")
    return rows.select(
        "account_id", "month", "next_month", "overdue_next", (F.col("next_month") >= hold_from).alias("held_out"),
        "billed_months", "overdue_months", streak.alias("overdue_streak"), "mean_billed",
    )


def _overdue_months(transactions: DataFrame) -> DataFrame:
    month = F.col("month")
    return monthly(transactions).select(
        "account_id", "month", "service_zone",
        (F.col("payment_status_clean") == "OVERDUE").cast("double").alias("overdue"),
        (month.substr(1, 4).cast("int") * 12 + month.substr(6, 2).cast("int")).alias("index"),
    )


def overdue_risk_scores(
    transactions: DataFrame,
    prior_strength: float = 3.0,
    half_life: float = 6.0,
    train_before: str | None = None,
) -> DataFrame:
    """Per account, the chance that its next billed month is overdue.

    It is the account's overdue rate, in which a month counts half as much as one
    ``half_life`` months later, joined by ``prior_strength`` months at its zone's
    rate. Only months before ``train_before`` are used when it is given.
    """
    rows = _overdue_months(transactions)
    if train_before is not None:
        rows = rows.where(F.col("month") < train_before)
    # Ages count from the account's newest month, so weights are at most 1 for any year.
    age = F.max("index").over(Window.partitionBy("account_id")) - F.col("index")
    weighted = rows.withColumn("weight", F.pow(F.lit(0.5), age / half_life))
    accounts = weighted.groupBy("account_id").agg(
        F.max(F.struct("month", "service_zone")).alias("newest"),
        F.sum("weight").alias("history_weight"), F.sum(F.col("weight") * F.col("overdue")).alias("overdue_weight"),
    ).select("account_id", "newest.*", "history_weight", "overdue_weight")
    # One row per zone text; zone names carry dirt, so the join strategy is
    # left to the size-checked planner rather than forced.
    zones = rows.groupBy(F.col("service_zone").alias("zone")).agg(F.avg("overdue").alias("zone_rate"))
    scored = accounts.join(zones, F.col("service_zone").eqNullSafe(F.col("zone")))
    risk = (F.col("overdue_weight") + prior_strength * F.col("zone_rate")) / (F.col("history_weight") + prior_strength)
    return scored.select(
        "account_id", F.col("month").alias("scored_after_period"), "service_zone", "history_weight", risk.alias("overdue_risk")
    )


def overdue_risk_evaluation(transactions: DataFrame, holdout_from: str, **params) -> DataFrame:
    """Held-out check of ``overdue_risk_scores``: scores learned before
    ``holdout_from`` against each account's first month from then on. Reports
    the Brier score of the model and of the constant training rate."""
    scores = overdue_risk_scores(transactions, train_before=holdout_from, **params)
    rows = _overdue_months(transactions)
    outcome = rows.where(F.col("month") >= holdout_from).groupBy("account_id").agg(F.min_by("overdue", "month").alias("actual"))
    rate = rows.where(F.col("month") < holdout_from).agg(F.avg("overdue")).scalar()
    return scores.join(outcome, "account_id").agg(
        F.count("*").alias("accounts"),
        F.avg(F.pow(F.col("overdue_risk") - F.col("actual"), 2)).alias("model_brier"),
        F.avg(F.pow(rate - F.col("actual"), 2)).alias("constant_brier"),
    )
