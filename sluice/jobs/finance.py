"""The finance job: invoice pages and contractor work-order files to headers,
lines, vendors, reconciled work orders, quarantines and the spend summary.

A refresh appends newly landed page files and work-order files to their
bronze tables (progress checkpointed per feed), then recomputes silver and
gold from all of bronze. Work-order feeds are described by
``WorkOrderFeed``; a further contractor is one more description.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans import finance as plan
from sluice.sources.files import BATCH_FILES, FileFeed, ingest_files, latest_batches, read_bronze
from sluice.sources.tables import Warehouse


@dataclass(frozen=True)
class FinanceLayout:
    """Where the finance job reads and writes. Page files land under
    ``landing_root``/``erp_dir``, work orders under each feed's landing
    folder; ``_source_file`` is relative to ``landing_root``."""

    landing_root: str
    warehouse_root: str
    checkpoint_root: str
    erp_dir: str = "erp"
    feeds: Sequence[plan.WorkOrderFeed] = plan.WORK_ORDER_FEEDS

    def page_feed(self) -> FileFeed:
        return FileFeed(
            name="erp_invoice_raw",
            watch_dir=f"{self.landing_root.rstrip('/')}/{self.erp_dir}",
            fmt="json",
            glob="*.json",
            relative_to=self.landing_root,
            schema_hints=plan.INVOICE_PAGE_HINTS,
        )

    def work_order_feed(self, feed: plan.WorkOrderFeed) -> FileFeed:
        return FileFeed(
            name=feed.raw_table,
            watch_dir=f"{self.landing_root.rstrip('/')}/{feed.landing_dir}",
            fmt="csv",
            glob="*.csv",
            relative_to=self.landing_root,
            tags={"contractor_id": feed.contractor_id},
            columns=tuple(feed.native_columns()),
        )


def ingest_finance(
    spark: SparkSession,
    layout: FinanceLayout,
    arrivals: DataFrame | None = None,
    max_files_per_trigger: int | None = BATCH_FILES,
) -> Warehouse:
    """Append newly landed page and work-order files to their bronze tables."""
    wh = Warehouse(spark, layout.warehouse_root)
    pages = layout.page_feed()
    ingest_files(spark, pages, wh.path("bronze", pages.name), f"{layout.checkpoint_root}/{pages.name}",
                 arrivals, max_files_per_trigger)
    for feed in layout.feeds:
        files = layout.work_order_feed(feed)
        ingest_files(spark, files, wh.path("bronze", files.name), f"{layout.checkpoint_root}/{files.name}",
                     arrivals, max_files_per_trigger)
    return wh


def raw_work_orders(spark: SparkSession, wh: Warehouse, feed: plan.WorkOrderFeed) -> DataFrame:
    """A contractor's bronze rows with its native columns (null where a
    file's header lacked one)."""
    raw = read_bronze(spark, wh.path("bronze", feed.raw_table))
    cols = [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in feed.native_columns()]
    return raw.select(*cols, "line_no", "contractor_id", "_source_file", "_ingest_ts")


def rebuild_finance_tables(spark: SparkSession, wh: Warehouse, layout: FinanceLayout, run_ts: datetime) -> None:
    """Silver and gold tables from all of bronze. The exploded invoices and
    the reconciled work orders are written once as internal tables and read
    back by their consumers."""
    rejected_at = F.lit(run_ts).cast("timestamp")
    pages = read_bronze(spark, wh.path("bronze", "erp_invoice_raw")).select("data", "_source_file", "_ingest_ts")
    wh.write_snapshot(plan.invoice_exploded(pages), "silver", "_invoice_exploded")
    exploded = wh.read("silver", "_invoice_exploded")
    wh.write_snapshot(plan.invoice_header(exploded), "silver", "invoice_header", plan.COMMENTS["invoice_header"])
    wh.write_snapshot(plan.reject_invoice(exploded, rejected_at), "silver", "reject_invoice",
                      plan.COMMENTS["reject_invoice"])
    wh.write_snapshot(plan.invoice_line_item(exploded), "silver", "invoice_line_item",
                      plan.COMMENTS["invoice_line_item"])
    wh.write_snapshot(plan.dim_vendor(exploded), "silver", "dim_vendor", plan.COMMENTS["dim_vendor"])

    feeds = [(f, raw_work_orders(spark, wh, f)) for f in layout.feeds]
    wh.write_snapshot(plan.contractor_reconciled(feeds), "silver", "_contractor_reconciled")
    reconciled = wh.read("silver", "_contractor_reconciled")
    wh.write_snapshot(plan.contractor_workorder(reconciled), "silver", "contractor_workorder",
                      plan.COMMENTS["contractor_workorder"])
    wh.write_snapshot(plan.reject_contractor_workorder(reconciled, rejected_at), "silver",
                      "reject_contractor_workorder", plan.COMMENTS["reject_contractor_workorder"])

    erp = plan.erp_spend_by_zone_project(wh.read("silver", "invoice_header"), wh.read("silver", "invoice_line_item"))
    contractor = plan.contractor_spend_by_zone(wh.read("silver", "contractor_workorder"))
    wh.write_snapshot(plan.fct_spend(erp, contractor), "gold", "fct_spend", plan.COMMENTS["fct_spend"])


def refresh_finance(
    spark: SparkSession,
    layout: FinanceLayout,
    arrivals: DataFrame | None = None,
    max_files_per_trigger: int | None = BATCH_FILES,
) -> DataFrame:
    """Run the finance job once; returns the spend summary as written."""
    run_ts = datetime.now(timezone.utc)
    wh = ingest_finance(spark, layout, arrivals, max_files_per_trigger)
    wh.register("bronze", "erp_invoice_raw", plan.COMMENTS["erp_invoice_raw"])
    for feed in layout.feeds:
        wh.register("bronze", feed.raw_table, f"Work-order files of contractor {feed.contractor_id} as landed.")
    tables = [layout.page_feed().name, *(feed.raw_table for feed in layout.feeds)]
    state = latest_batches(spark, [wh.path("bronze", name) for name in tables])
    if wh.rebuilt_from("finance") != state:  # else nothing has landed since the last finished rebuild
        rebuild_finance_tables(spark, wh, layout, run_ts)
        wh.record_rebuild("finance", state)
    return wh.read("gold", "fct_spend")
