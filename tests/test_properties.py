"""Properties of the operators, checked on generated rows."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions import NUMBER_PATTERN, mask_tail, parse_number
from sluice.operators import first_failure, flag_latest, keep_latest, tag_first_failure
from sluice.queries import billing as q

ROW = st.tuples(
    st.sampled_from(["a", "b", "c", " a", None]),  # key, with a padded and a null key
    st.integers(0, 3),  # load time: ties are common
    st.sampled_from(["f1", "f2"]),  # file
    st.text(alphabet="xyz", max_size=2),  # payload
)
SCHEMA = "k string, ts int, f string, v string"
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(raw):
    # A unique line number per row makes (ts, file, line) a total order.
    return [(k, ts, f, v, i) for i, (k, ts, f, v) in enumerate(raw)]


def _brute_latest(rows):
    best = {}
    for k, ts, f, v, line in rows:
        if k not in best or (ts, f, line) > best[k][0]:
            best[k] = ((ts, f, line), v)
    return {k: v for k, (_, v) in best.items()}


@SLOW
@given(st.lists(ROW, min_size=1, max_size=30), st.integers(1, 5))
def test_keep_latest_ignores_order_and_partitioning(spark, raw, parts):
    rows = _rows(raw)
    df = spark.createDataFrame(rows, SCHEMA + ", line int")
    shuffled = spark.createDataFrame(list(reversed(rows)), SCHEMA + ", line int").repartition(parts)
    expected = _brute_latest(rows)
    for frame in (df, shuffled):
        got = {r.k: r.v for r in keep_latest(frame, ["k"], ["ts", "f", "line"], ["v"]).collect()}
        assert got == expected


@SLOW
@given(st.lists(ROW, min_size=1, max_size=30))
def test_flag_latest_marks_exactly_one_row_per_key(spark, raw):
    rows = _rows(raw)
    df = spark.createDataFrame(rows, SCHEMA + ", line int").repartition(3)
    flagged = flag_latest(df, ["k"], ["ts", "f", "line"]).collect()
    assert len(flagged) == len(rows)
    latest_lines = {}
    for k, ts, f, v, line in rows:
        if k not in latest_lines or (ts, f, line) > latest_lines[k][0]:
            latest_lines[k] = ((ts, f, line), line)
    winners = {line for _, line in latest_lines.values()}
    assert {r.line for r in flagged if r._is_latest} == winners


@SLOW
@given(st.lists(ROW, min_size=1, max_size=30))
def test_first_failure_partitions_rows(spark, raw):
    df = spark.createDataFrame(_rows(raw), SCHEMA + ", line int")
    tagged = tag_first_failure(df, [("no_key", F.col("k").isNull()), ("early", F.col("ts") < 1)])
    got = {r.line: r._dq_reason for r in tagged.collect()}
    for k, ts, _, _, line in _rows(raw):
        assert got[line] == ("no_key" if k is None else "early" if ts < 1 else None)


NUMBER_TEXT = st.one_of(
    st.from_regex(r"\A *[+-]?[0-9]{1,6}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})? *\Z"),
    st.sampled_from(["1,250", "N/A", "TBC", "NaN", "Infinity", "1d", "0x10", "", " ", ".", "-", "1.2.3", "5."]),
    st.text(alphabet="0123456789.,- eE", max_size=6),
)


@SLOW
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=25))
def test_parse_number_matches_pattern_and_python_float(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r.i: r.x for r in spark.createDataFrame(rows, "i int, t string").select("i", parse_number("t").alias("x")).collect()}
    pattern = re.compile(NUMBER_PATTERN)
    for i, t in rows:
        expected = float(t.strip()) if pattern.match(t) else None
        if expected is None:
            assert got[i] is None
        else:
            assert got[i] == expected


def test_mask_tail_on_built_values(spark):
    # Made-up contact numbers.
    df = spark.createDataFrame([("81234567",), ("12",), ("",), (None,), ("081 2345",), ("ab€cdé",)], "c string")
    got = [r.m for r in df.select(mask_tail("c").alias("m")).collect()]
    assert got == ["XXXX4567", "XXXX12", "XXXX", None, "XXXX2345", "XXXX€cdé"]


def test_results_do_not_depend_on_ansi_mode(spark, sf0001):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append(sorted(map(repr, q.fct_consumption_billing(spark, sf0001).collect())))
            results.append(sorted(map(repr, q.billing_transaction(spark, sf0001).collect())))
        assert results[0] == results[2] and results[1] == results[3]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_plans_have_no_python_evaluation(spark, sf0001):
    from sluice.queries import finance

    for df in (
        q.fct_consumption_billing(spark, sf0001),
        q.billing_validated(spark, sf0001),
        q.masked_pii_read(spark, sf0001),
        finance.fct_spend(spark, sf0001),
        finance.contractor_reconciled(spark, sf0001),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_unused_columns_are_not_read(spark, sf0001):
    plan = q.fct_consumption_billing(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for line in plan.split("\n"):
        if "FileScan" in line:
            assert "customer_name" not in line and "remarks" not in line


def test_first_failure_with_no_rules_is_null(spark):
    assert spark.range(1).select(first_failure([]).alias("r")).collect()[0].r is None


def test_numbers_and_dates_parse_exactly(spark):
    from sluice.functions import parse_date, parse_decimal

    texts = [("12", 12.0), ("12\n", None), ("1e30", 1e30), ("0.0000004", 4e-7), (" +.5 ", 0.5), ("1,250", None), ("NaN", None), (None, None)]
    rows = spark.createDataFrame(texts, "t string, n double").select("t", "n", parse_number("t").alias("number")).collect()
    assert all(r.number == r.n for r in rows)
    small = spark.createDataFrame([("0.0000004",)], "t string").select(parse_decimal("t").alias("d")).first()
    assert float(small.d) == 4e-7
    dates = [("2024-01-01", True), ("+12024-01-01", False), ("2024-1-1", False), ("2024-02-30", False), ("2024-01-01\n", False)]
    for r in spark.createDataFrame(dates, "t string, ok boolean").select("t", "ok", parse_date("t", "yyyy-MM-dd").alias("d")).collect():
        assert (r.d is not None) == r.ok, r.t
