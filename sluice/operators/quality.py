"""Rule-based validation: tag, split into valid and quarantined, and measure.

A rule is a ``(reason, failing_condition)`` pair. Rules are ordered and the
first failing one names the row's reason, so every row carries at most one
reason and the valid and rejected outputs partition the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

REASON = "_dq_reason"
REJECTED_AT = "_rejected_at"
LINEAGE = ("_source_file", "_ingest_ts")

Rule = tuple[str, Column]


def first_failure(rules: Sequence[Rule]) -> Column:
    """One CASE expression: the reason of the first failing rule, else null.

    A condition that evaluates to null does not fail its rule.
    """
    expr = None
    for reason, failing in rules:
        expr = F.when(failing, F.lit(reason)) if expr is None else expr.when(failing, F.lit(reason))
    if expr is None:
        return F.lit(None).cast("string")
    return expr.otherwise(F.lit(None).cast("string"))


def tag_first_failure(df: DataFrame, rules: Sequence[Rule], column: str = REASON) -> DataFrame:
    """Add ``column`` holding the first failed rule of each row (null: valid)."""
    return df.withColumn(column, first_failure(rules))


def valid_rows(df: DataFrame, column: str = REASON) -> DataFrame:
    """Rows that failed no rule."""
    return df.where(F.col(column).isNull())


def rejected_rows(
    df: DataFrame,
    columns: Sequence[str],
    column: str = REASON,
    lineage: Sequence[str] = LINEAGE,
    rejected_at: Column | None = None,
) -> DataFrame:
    """Quarantine view: rows with a reason, narrowed to ``columns``, the reason,
    their lineage and the time of rejection (processing time by default)."""
    ts = F.current_timestamp() if rejected_at is None else rejected_at
    return (
        df.where(F.col(column).isNotNull())
        .select(*columns, column, *lineage)
        .withColumn(REJECTED_AT, ts)
    )


def split_quarantine(
    df: DataFrame,
    reject_columns: Sequence[str],
    column: str = REASON,
    lineage: Sequence[str] = LINEAGE,
    rejected_at: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Valid rows and quarantined rows of a tagged DataFrame, as two
    complementary filters over the same plan."""
    return valid_rows(df, column), rejected_rows(df, reject_columns, column, lineage, rejected_at)


def expectation_counts(expectations: Mapping[str, Column]) -> list[Column]:
    """Aggregate columns counting rows that pass, fail or cannot be judged
    (predicate null) for each named expectation."""
    out = []
    for name, predicate in expectations.items():
        out += [
            F.count_if(predicate).alias(f"{name}__passed"),
            F.count_if(~predicate).alias(f"{name}__failed"),
            F.count_if(predicate.isNull()).alias(f"{name}__unknown"),
        ]
    out.append(F.count(F.lit(1)).alias("__total"))
    return out


def expectation_report(df: DataFrame, expectations: Mapping[str, Column]) -> DataFrame:
    """One row per warn-only expectation: passed, failed, unknown and total rows.

    The expectations never remove rows; they are measured in a single
    aggregation pass over ``df``.
    """
    counts = df.agg(*expectation_counts(expectations))
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("expectation"),
                F.col(f"{name}__passed").alias("passed_rows"),
                F.col(f"{name}__failed").alias("failed_rows"),
                F.col(f"{name}__unknown").alias("unknown_rows"),
                F.col("__total").alias("total_rows"),
            )
            for name in expectations
        ]
    )
    return counts.select(F.inline(rows))


def observe_expectations(
    df: DataFrame, expectations: Mapping[str, Column], name: str = "expectations"
) -> tuple[DataFrame, Observation]:
    """Attach the expectation counts to ``df`` as an ``Observation``; they are
    filled in by whatever action writes ``df``, with no extra pass."""
    obs = Observation(name)
    return df.observe(obs, *expectation_counts(expectations)), obs


def observation_rows(metrics: Mapping[str, int], expectations: Sequence[str]) -> list[tuple]:
    """Turn observed expectation metrics into report rows."""
    total = metrics.get("__total", 0)
    return [
        (
            name,
            metrics.get(f"{name}__passed", 0),
            metrics.get(f"{name}__failed", 0),
            metrics.get(f"{name}__unknown", 0),
            total,
        )
        for name in expectations
    ]
