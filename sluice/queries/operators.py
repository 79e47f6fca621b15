"""Single-operator queries over the landed-extract tables.

Each applies one operator of the library to the real tables, so the operator
can be run and checked on its own: a whole-table scan, a row filter, a
projection with renames, the personal-data split, and profiles of what the
number and date parsers make of every distinct raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import parse_date, parse_number
from sluice.operators import conform, split_sensitive
from sluice.plans import billing as billing_plan
from sluice.plans import finance as finance_plan
from sluice.queries.billing import billing_bronze
from sluice.queries.finance import contractor_raw
from sluice.sources.landed import read_table


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole billing extract table as landed."""
    return read_table(spark, tables_dir, "billing_extract")


def filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze billing rows that carry an account id (a null test pushed down
    to the scans)."""
    return billing_bronze(spark, tables_dir).where(F.col("account_id").isNotNull())


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contractor B's native columns selected and renamed onto the work-order
    names, without any parsing."""
    feed = next(f for f in finance_plan.WORK_ORDER_FEEDS if f.contractor_id == "B")
    raw = contractor_raw(spark, tables_dir, feed)
    return conform(
        raw,
        {
            "work_order_id": F.col(feed.id_column),
            "zone": F.col(feed.zone_column),
            "description": F.col(feed.description_column),
            "completion_date_text": F.col(feed.date_column),
            "cost_text": F.col(feed.cost_column),
            "contractor_id": F.col("contractor_id"),
            "_source_file": F.col("_source_file"),
        },
    )


def pii_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-personal side of the bronze billing rows: every column except
    name, address and contact, keyed like the personal side."""
    public, _ = split_sensitive(billing_bronze(spark, tables_dir), ["account_id"], billing_plan.PII_COLUMNS)
    return public


def parse_number_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct billed-amount text of bronze, the number it reads as
    (null when it is not a number) and how many rows carry it."""
    counts = billing_bronze(spark, tables_dir).groupBy("amount_billed").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("amount_billed", parse_number("amount_billed").alias("amount"), "rows")


def parse_date_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct completion-date text of each contractor feed, parsed by
    that feed's pattern (null when it does not match strictly), with counts."""
    frames = []
    for feed in finance_plan.WORK_ORDER_FEEDS:
        raw = contractor_raw(spark, tables_dir, feed)
        frames.append(
            raw.groupBy(F.col(feed.date_column).alias("date_text")).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(feed.contractor_id).alias("contractor_id"),
                "date_text",
                F.lit(feed.date_format).alias("date_format"),
                parse_date("date_text", feed.date_format).alias("completion_date"),
                "rows",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
