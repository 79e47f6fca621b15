"""Finance queries over a folder of landed-extract tables.

Each function takes a session and the folder holding ``invoice_pages`` and
the three contractor work-order tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import finance as plan
from sluice.plans import finance_reports as reports
from sluice.session import scratch_dir
from sluice.sources.deliveries import take_deliveries
from sluice.sources.landed import bronze_from_landed, read_table


def erp_invoice_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze invoice pages: one row per page file (a page file lands once),
    nesting kept, with lineage columns."""
    pages = read_table(spark, tables_dir, plan.INVOICE_TABLE)
    return bronze_from_landed([pages], drop_file_copies=False)


def contractor_raw(spark: SparkSession, tables_dir: str, feed: plan.WorkOrderFeed) -> DataFrame:
    """Bronze rows of one contractor feed: native columns, each landed
    (file, line) once, the feed's contractor id and lineage."""
    raw = read_table(spark, tables_dir, feed.table)
    return bronze_from_landed([raw], tags={"contractor_id": feed.contractor_id})


def _feed(contractor_id: str) -> plan.WorkOrderFeed:
    return next(f for f in plan.WORK_ORDER_FEEDS if f.contractor_id == contractor_id)


def contractor_a_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contractor_raw(spark, tables_dir, _feed("A"))


def contractor_b_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contractor_raw(spark, tables_dir, _feed("B"))


def contractor_c_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contractor_raw(spark, tables_dir, _feed("C"))


def _exploded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.invoice_exploded(erp_invoice_raw(spark, tables_dir))


def _header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.invoice_header(_exploded(spark, tables_dir))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.invoice_line_item(_exploded(spark, tables_dir))


def _reconciled(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = [(f, contractor_raw(spark, tables_dir, f)) for f in plan.WORK_ORDER_FEEDS]
    return plan.contractor_reconciled(feeds)


def _workorders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.contractor_workorder(_reconciled(spark, tables_dir))


def _erp_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    exploded = _exploded(spark, tables_dir)
    return plan.erp_spend_by_zone_project(plan.invoice_header(exploded), plan.invoice_line_item(exploded))


def _contractor_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.contractor_spend_by_zone(_workorders(spark, tables_dir))


def invoice_exploded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _exploded(spark, tables_dir)


def invoice_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _header(spark, tables_dir)


def reject_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.reject_invoice(_exploded(spark, tables_dir))


def invoice_line_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir)


def dim_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.dim_vendor(_exploded(spark, tables_dir))


def contractor_reconciled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reconciled(spark, tables_dir)


def contractor_workorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _workorders(spark, tables_dir)


def reject_contractor_workorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.reject_contractor_workorder(_reconciled(spark, tables_dir))


def erp_spend_by_zone_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _erp_spend(spark, tables_dir)


def contractor_spend_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _contractor_spend(spark, tables_dir)


def fct_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.fct_spend(_erp_spend(spark, tables_dir), _contractor_spend(spark, tables_dir))


def invoice_line_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    exploded = _exploded(spark, tables_dir)
    return plan.invoice_line_enriched(plan.invoice_header(exploded), plan.invoice_line_item(exploded))


def invoice_header_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.invoice_header_latest(_exploded(spark, tables_dir))


def erp_spend_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.erp_spend_deduplicated(_exploded(spark, tables_dir))


def top_contractor_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_contractor_by_zone(_contractor_spend(spark, tables_dir))


def zone_spend_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zone_spend_reconciliation(_erp_spend(spark, tables_dir), _contractor_spend(spark, tables_dir))


def erp_spend_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    exploded = _exploded(spark, tables_dir)
    return reports.erp_spend_by_vendor(plan.invoice_header(exploded), plan.invoice_line_item(exploded))


def erp_spend_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    exploded = _exploded(spark, tables_dir)
    return reports.erp_spend_by_currency(plan.invoice_header(exploded), plan.invoice_line_item(exploded))


def workorder_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.workorder_monthly_spend(_workorders(spark, tables_dir))


def workorder_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.workorder_duplicate_ids(_workorders(spark, tables_dir))


def invoice_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.invoice_replays(_exploded(spark, tables_dir))


def invoices_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.invoices_without_lines(_exploded(spark, tables_dir))


def vendor_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vendor_name_conflicts(plan.dim_vendor(_exploded(spark, tables_dir)))


def invoice_currency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.invoice_currency_profile(_exploded(spark, tables_dir))


def contractor_cost_extraction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _feed("C")
    return reports.contractor_cost_extraction_audit(contractor_raw(spark, tables_dir, feed), feed.cost_column)


def zone_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zone_coverage(_header(spark, tables_dir), _workorders(spark, tables_dir))


def vendor_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vendor_identity_components(_exploded(spark, tables_dir))


def contractor_workorder_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work orders once each, with every written form of date and cost read."""
    raw = lambda feed: bronze_from_landed([read_table(spark, tables_dir, feed.table)], drop_file_copies=False)
    return plan.corrected_work_orders([(feed, raw(feed)) for feed in plan.WORK_ORDER_FEEDS])


def invoice_line_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.invoice_line_duplicates(erp_invoice_raw(spark, tables_dir))


def invoice_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land delivered invoice pages as text in a bronze table and return their lines."""
    table = scratch_dir(spark, "invoice-files")
    for batch in range(2):  # the second batch finds every path taken
        take_deliveries(read_table(spark, tables_dir, "invoice_files"), table, batch)
    return reports.invoice_page_lines(spark.read.parquet(table))
