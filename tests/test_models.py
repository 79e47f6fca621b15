"""Learned scores: hand-made accounts with a known answer, and held-out months."""

from __future__ import annotations

from sluice.plans.billing_models import (
    consumption_anomaly_scores,
    new_reading_scores,
    overdue_next_period,
    overdue_risk_evaluation,
    overdue_risk_scores,
)

COLUMNS = "account_id string, billing_period string, service_zone string, consumption_value_m3 double, payment_status_clean string, amount_billed string"


def _bills(spark, readings, account="A", status="PAID"):
    return spark.createDataFrame([(account, p, "East", v, status, "5") for p, v in readings], COLUMNS)


def test_steady_account_has_one_anomaly(spark):
    bills = _bills(spark, [(f"2023-{m:02d}", 10.0) for m in range(1, 12)] + [("2023-12", 50000.0), ("odd text", None)])
    for score in (consumption_anomaly_scores, new_reading_scores):
        rows = score(bills).collect()
        assert len(rows) == 12
        assert [r.consumption_value_m3 for r in rows if r.is_anomaly] == [50000.0]


def test_new_readings_are_scored_by_earlier_months_only(spark):
    bills = _bills(spark, [("202301", 1.0), ("2023-02", 3.0), ("2023-03", 2.0), ("2023-04", -4.0), ("2023", 9.0)])
    rows = {r.month: r for r in new_reading_scores(bills).collect()}
    assert sorted(rows) == ["2023-01", "2023-02", "2023-03", "2023-04"]
    assert [rows[m].baseline_median for m in sorted(rows)] == [None, 1.0, 2.0, 2.0]
    assert rows["2023-03"].robust_z is None and rows["2023-03"].history_readings == 2
    assert abs(rows["2023-04"].robust_z - -6 / 1.4826) < 1e-9 and rows["2023-04"].is_anomaly


def test_later_months_do_not_change_features(spark):
    bills = _bills(spark, [("2023-01", 1.0), ("202302", 1.0)], status="OVERDUE").union(
        _bills(spark, [("2023-02", 1.0)])).union(_bills(spark, [("2024-05", 1.0)], status="OVERDUE"))
    rows = sorted(overdue_next_period(bills).collect())
    assert [tuple(r)[1:8] for r in rows] == [
        ("2023-01", "2023-02", False, False, 1, 1, 1),  # 2023-02 counts, not 202302
        ("2023-02", "2024-05", True, True, 2, 1, 0),
        ("2024-05", None, None, None, 3, 2, 1),
    ]
    early = sorted(overdue_next_period(bills.where("billing_period < '2024'")).collect())
    features = ["month", "billed_months", "overdue_months", "overdue_streak", "mean_billed"]
    assert [[r[c] for c in features] for r in early] == [[r[c] for c in features] for r in rows[:2]]


def test_overdue_risk_learns_from_payment_habits(spark):
    months = [(f"{y}-{m:02d}", 1.0) for y in (2022, 2023, 2024) for m in range(1, 13)]
    bills = None
    for i in range(12):
        part = _bills(spark, months, f"A{i}", "OVERDUE" if i % 3 == 0 else "PAID")
        bills = part if bills is None else bills.union(part)
    r = overdue_risk_evaluation(bills, "2024-01").first()
    assert r.accounts == 12
    assert r.constant_brier > 0.2 and r.model_brier < r.constant_brier / 4


def test_overdue_risk_is_a_probability_for_any_month(spark):
    bills = _bills(spark, [("0001-01", 1.0), ("202401", 1.0), ("9999-12", 1.0)], status="OVERDUE").union(_bills(spark, [("202402", 1.0)], "B"))
    rows = overdue_risk_scores(bills).collect()
    assert {r.account_id for r in rows} == {"A", "B"}
    assert all(0.0 <= r.overdue_risk <= 1.0 for r in rows)
