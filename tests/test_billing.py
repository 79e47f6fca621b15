"""Billing queries against their reference SQL, on the scaled and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.plans import billing_sql as sql
from sluice.queries import billing as q

from conftest import assert_same_rows, duck_rows


def test_outcomes_partition_bronze(spark, sf001):
    """Rows without an account go only to the customer quarantine; every other
    row is either a transaction or a transaction reject."""
    bronze = q.billing_raw(spark, sf001).count()
    no_account = q.reject_customer_raw(spark, sf001).count()
    tx = q.billing_transaction(spark, sf001).count()
    rejected = q.reject_billing_transaction(spark, sf001)
    assert no_account + tx + rejected.count() == bronze
    reasons = {r[0] for r in rejected.select("_dq_reason").distinct().collect()}
    assert reasons <= {"missing_billing_period", "duplicate_account_period"}


def test_reject_tables_hold_no_personal_columns(spark, sf0001):
    for df in (q.reject_customer_raw(spark, sf0001), q.reject_billing_transaction(spark, sf0001)):
        assert not {"customer_name", "address", "contact_number"} & set(df.columns)
        assert "_rejected_at" in df.columns


def test_reject_rows_match_reference(spark, sf001):
    """Quarantines equal their definitions, apart from the time of rejection."""
    ref = "WITH " + sql.BRONZE_CTE + """
        SELECT account_id, billing_period, service_zone, amount_billed, _dq_reason,
               _source_file, _ingest_ts FROM billing_validated WHERE _dq_reason IS NOT NULL"""
    assert_same_rows(q.reject_billing_transaction(spark, sf001), ref, sf001, drop=("_rejected_at",))
    ref = "WITH " + sql.BRONZE_CTE + """
        SELECT meter_id, service_zone, billing_period, _dq_reason, _source_file, _ingest_ts
        FROM account_validated WHERE _dq_reason IS NOT NULL"""
    assert_same_rows(q.reject_customer_raw(spark, sf001), ref, sf001, drop=("_rejected_at",))


def test_expectation_counts_add_up(spark, sf001):
    r = q.no_negative_consumption_report(spark, sf001).collect()[0]
    assert r.passed_rows + r.failed_rows + r.unknown_rows == r.total_rows
    assert r.total_rows == q.billing_transaction(spark, sf001).count()


def test_masked_read_depends_on_reader(spark, sf0001):
    clear = q.masked_pii_read(spark, sf0001, "user_014")
    hidden = q.masked_pii_read(spark, sf0001, "user_004")  # its group differs in case
    stored = q.pii_customer(spark, sf0001).select("account_id", "contact_number")
    joined = hidden.alias("h").join(stored.alias("s"), "account_id")
    bad = joined.where(
        F.col("h.contact_number").isNotNull()
        & (F.col("h.contact_number") != F.concat(F.lit("XXXX"), F.right("s.contact_number", F.lit(4))))
    )
    assert bad.count() == 0
    assert clear.join(stored, ["account_id", "contact_number"]).count() == stored.where(
        F.col("contact_number").isNotNull()
    ).count()


def test_approx_distinct_meters_within_bound(spark, sf001):
    exact = dict(
        ((r[0], r[1]), r[2])
        for r in duck_rows(
            "WITH " + sql.BRONZE_CTE + """SELECT service_zone, billing_period, count(DISTINCT meter_id)
            FROM billing_bronze WHERE account_id IS NOT NULL AND billing_period IS NOT NULL
            GROUP BY ALL""",
            sf001,
        )[1]
    )
    got = q.approx_distinct_meters_by_zone(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        m = exact[(r.service_zone, r.billing_period)]
        assert abs(r.meters - m) <= max(0.05 * m, 2)


def test_quantiles_within_rank_bound(spark, sf001):
    import math

    values = {}
    for z, p, v in duck_rows(
        "WITH " + sql.BRONZE_CTE + """SELECT service_zone, billing_period, consumption_value_m3
        FROM billing_transaction WHERE consumption_value_m3 IS NOT NULL""",
        sf001,
    )[1]:
        values.setdefault((z, p), []).append(v)
    got = q.consumption_quantiles_by_zone(spark, sf001).collect()
    assert len(got) == len(values)
    for r in got:
        xs = sorted(values[(r.service_zone, r.billing_period)])
        n = len(xs)
        assert r.readings == n
        for qv, est in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_summary_reads_each_table_once_and_joins_nothing(spark, sf001):
    from sluice.queries.billing import fct_consumption_billing

    plan = fct_consumption_billing(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 2 and "Join" not in plan


def test_totals_keep_very_large_and_very_small_amounts(spark):
    from sluice.plans.billing import money_sum

    rows = [("a", "1e30"), ("a", "5"), ("b", "0.0000004"), ("c", "N/A"), ("d", "0.1"), ("d", "0.2"), ("d", None)]
    out = spark.createDataFrame(rows, "k string, t string").groupBy("k").agg(money_sum("t").alias("n")).collect()
    assert dict(out) == {"a": 1e30, "b": 4e-7, "c": None, "d": 0.3}
