"""Finance datasets: paged invoice extracts and contractor work-order feeds to
invoice headers and lines, vendors, reconciled work orders, quarantines and
a spend summary.

Work-order feeds differ in column names, date format and how cost is
written; each is described by a ``WorkOrderFeed``, so a further contractor
is one more description and no new code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import default_with_flag, extract_number, parse_date, parse_number
from sluice.functions.parse import first_amount, parse_written_date
from sluice.operators import (
    conform,
    explode_records,
    keep_latest,
    rejected_rows,
    tag_first_failure,
    union_all,
    valid_rows,
)

INVOICE_TABLE = "invoice_pages"

MISSING_INVOICE = "missing_invoice_id"
MISSING_WORK_ORDER = "missing_work_order_id"
BAD_DATE = "unparseable_completion_date"
BAD_COST = "unparseable_cost"

# Currency assumed when an invoice leaves it null or empty.
DEFAULT_CURRENCY = "SGD"

# Invoice fields lifted out of each element of a page's ``data`` array.
INVOICE_FIELDS = {
    "invoice_id": "invoice_id",
    "cost_center": "cost_center",
    "vendor_id": "vendor.id",
    "vendor_name": "vendor.name",
    "site_zone": "site_zone",
    "currency_raw": "currency",
    "invoice_date": "invoice_date",
    "project_code": "project_code",
    "line_items": "line_items",
}

LINE_FIELDS = {
    "line_no": "line_no",
    "description": "description",
    "qty": "qty",
    "unit_cost": "unit_cost",
}

INVOICE_DESCRIPTIVE = ("cost_center", "vendor_id", "vendor_name", "site_zone", "invoice_date", "project_code")

WORK_ORDER_COLUMNS = (
    "work_order_id", "zone", "description", "completion_date", "cost_sgd", "contractor_id",
    "_source_file", "_ingest_ts",
)

COMMENTS = {
    "erp_invoice_raw": "Invoice page files as landed, one row per page, nesting kept, with lineage.",
    "invoice_header": "Invoices with an id, vendor flattened; blank currency defaulted and flagged in currency_is_inferred.",
    "reject_invoice": "Invoices without an id, with their descriptive fields and provenance.",
    "invoice_line_item": "One row per line item of each invoice with an id, with its line total.",
    "dim_vendor": "Distinct vendor id and name pairs seen on invoices.",
    "contractor_workorder": "Work orders of all contractors mapped to one schema that pass the id, date and cost rules.",
    "reject_contractor_workorder": "Contractor rows with a missing id, or a date or cost that fails its feed's format.",
    "fct_spend": "Zone-by-project ERP spend combined with zone-by-contractor work-order spend; zones on one side only are kept.",
}


@dataclass(frozen=True)
class WorkOrderFeed:
    """How one contractor's files map onto the work-order schema.

    ``cost_mode`` is ``"number"`` when the cost column holds a plain number,
    or ``"extract"`` when it is free text from which the first run matching
    ``cost_pattern`` is taken.
    """

    contractor_id: str
    table: str
    id_column: str
    zone_column: str
    description_column: str
    date_column: str
    date_format: str
    cost_column: str
    cost_mode: str = "number"
    cost_pattern: str = r"[\d.]+"
    landing_dir: str = ""
    other_date_formats: tuple[str, ...] = ()

    @property
    def raw_table(self) -> str:
        return f"contractor_{self.contractor_id.lower()}_raw"

    def cost(self) -> Column:
        if self.cost_mode == "extract":
            return extract_number(self.cost_column, self.cost_pattern)
        if self.cost_mode == "number":
            return parse_number(self.cost_column)
        raise ValueError(f"unknown cost mode {self.cost_mode!r}")

    def native_columns(self) -> tuple[str, ...]:
        return (self.id_column, self.zone_column, self.description_column, self.date_column, self.cost_column)


# The three contractor feeds: id, zone, description, date (with its pattern)
# and cost columns, how cost is written, and the landing folder of the files.
WORK_ORDER_FEEDS = (
    WorkOrderFeed("A", "contractor_a_workorders", "work_order_id", "site_location", "work_description",
                  "date_completed", "yyyy-MM-dd", "cost_sgd", "number", landing_dir="contractor_a"),
    WorkOrderFeed("B", "contractor_b_workorders", "WO_Number", "Location", "Desc",
                  "CompletionDate", "dd/MM/yyyy", "Amount", "number", landing_dir="contractor_b",
                  other_date_formats=("yyyy-MM-dd",)),
    WorkOrderFeed("C", "contractor_c_workorders", "id", "loc_id", "notes",
                  "completed_on", "yyyy/MM/dd", "charge", "extract", landing_dir="contractor_c"),
)

# Pinned types of the invoice page documents, so that every batch of pages
# lands with the same schema whatever the numbers in it look like.
INVOICE_PAGE_HINTS = T.StructType([
    T.StructField("meta", T.StructType([
        T.StructField("page", T.LongType()),
        T.StructField("page_size", T.LongType()),
        T.StructField("total_pages", T.LongType()),
    ])),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("invoice_id", T.StringType()),
        T.StructField("cost_center", T.StringType()),
        T.StructField("vendor", T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("name", T.StringType()),
        ])),
        T.StructField("site_zone", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("project_code", T.StringType()),
        T.StructField("line_items", T.ArrayType(T.StructType([
            T.StructField("line_no", T.LongType()),
            T.StructField("description", T.StringType()),
            T.StructField("qty", T.DoubleType()),
            T.StructField("unit_cost", T.DoubleType()),
        ]))),
    ]))),
])


def invoice_exploded(pages: DataFrame) -> DataFrame:
    """One row per invoice of each page (null or empty pages give none),
    vendor flattened, tagged ``missing_invoice_id`` when the id is null."""
    rows = explode_records(pages, "data", INVOICE_FIELDS, keep=("_source_file", "_ingest_ts"))
    return tag_first_failure(rows, [(MISSING_INVOICE, F.col("invoice_id").isNull())])


def invoice_header(exploded: DataFrame) -> DataFrame:
    """Invoices with an id; null or empty currency becomes the default and is
    flagged (a single space is kept as it is)."""
    currency, inferred = default_with_flag("currency_raw", DEFAULT_CURRENCY)
    return valid_rows(exploded).select(
        "invoice_id", *INVOICE_DESCRIPTIVE,
        currency.alias("currency"), inferred.alias("currency_is_inferred"),
    )


def reject_invoice(exploded: DataFrame, rejected_at: Column | None = None) -> DataFrame:
    """Quarantine of invoices without an id; their lines are discarded."""
    return rejected_rows(exploded, INVOICE_DESCRIPTIVE, rejected_at=rejected_at)


def invoice_line_item(exploded: DataFrame) -> DataFrame:
    """One row per line item of every invoice with an id, with its total."""
    lines = explode_records(valid_rows(exploded), "line_items", LINE_FIELDS, keep=("invoice_id",))
    return lines.select(
        "invoice_id", *LINE_FIELDS, (F.col("qty") * F.col("unit_cost")).alias("line_total")
    )


def dim_vendor(exploded: DataFrame) -> DataFrame:
    """Distinct (vendor id, vendor name) pairs of invoices with an id."""
    return valid_rows(exploded).select("vendor_id", "vendor_name").distinct()


def conform_work_orders(feed: WorkOrderFeed, raw: DataFrame) -> DataFrame:
    """Map one contractor's raw rows onto the work-order schema."""
    return conform(
        raw,
        {
            "work_order_id": F.col(feed.id_column),
            "zone": F.col(feed.zone_column),
            "description": F.col(feed.description_column),
            "completion_date": parse_date(feed.date_column, feed.date_format),
            "cost_sgd": feed.cost(),
            "contractor_id": F.col("contractor_id"),
            "_source_file": F.col("_source_file"),
            "_ingest_ts": F.col("_ingest_ts"),
        },
    )


def contractor_reconciled(feeds: Sequence[tuple[WorkOrderFeed, DataFrame]]) -> DataFrame:
    """All feeds on one schema, each row tagged with its first failed rule:
    missing id, then unparseable date, then unparseable cost."""
    unioned = union_all([conform_work_orders(feed, raw) for feed, raw in feeds])
    return tag_first_failure(
        unioned,
        [
            (MISSING_WORK_ORDER, F.col("work_order_id").isNull()),
            (BAD_DATE, F.col("completion_date").isNull()),
            (BAD_COST, F.col("cost_sgd").isNull()),
        ],
    )


def corrected_work_orders(feeds: Sequence[tuple[WorkOrderFeed, DataFrame]]) -> DataFrame:
    """One row per contractor and work order: its latest row with an id, a date
    and a cost, read in every form that the contractor writes.

    ``reconciled_cost`` is what the strict rules of the feed read from that row.
    Repeated rows change nothing.
    """
    read = [
        conform(raw, {
            "contractor_id": F.lit(feed.contractor_id),
            "work_order_id": F.col(feed.id_column),
            "zone": F.col(feed.zone_column),
            "description": F.col(feed.description_column),
            "completion_date": parse_written_date(feed.date_column, (feed.date_format, *feed.other_date_formats)),
            "cost_sgd": first_amount(feed.cost_column),
            "reconciled_cost": feed.cost(),
            "_source_file": F.col("_source_file"), "_ingest_ts": F.col("_ingest_ts"), "line_no": F.col("line_no"),
        })
        for feed, raw in feeds
    ]
    usable = union_all(read).dropna(subset=["work_order_id", "completion_date", "cost_sgd"])
    values = ["zone", "description", "completion_date", "cost_sgd", "reconciled_cost", "_source_file", "_ingest_ts"]
    return keep_latest(usable, ["contractor_id", "work_order_id"], ["_ingest_ts", "_source_file", "line_no"], values)


def contractor_workorder(reconciled: DataFrame) -> DataFrame:
    """Accepted work orders, with their (always null) reason kept."""
    return valid_rows(reconciled)


def reject_contractor_workorder(reconciled: DataFrame, rejected_at: Column | None = None) -> DataFrame:
    """Quarantine of work orders that failed a rule."""
    return rejected_rows(reconciled, ["zone", "description", "contractor_id"], rejected_at=rejected_at)


def line_totals_per_invoice(lines: DataFrame) -> DataFrame:
    """Per invoice id: sum of line totals (null if all null) and line rows.

    Aggregating lines before they meet the headers shrinks the join input to
    one row per invoice, while the sums stay those of the header-line pairs.
    """
    return lines.groupBy("invoice_id").agg(
        F.sum("line_total").alias("_line_sum"), F.count(F.lit(1)).alias("_lines")
    )


def erp_spend_by_zone_project(header: DataFrame, lines: DataFrame) -> DataFrame:
    """ERP spend of header-line pairs by zone and project; an invoice delivered
    n times counts its lines n*n times, as the pairs do."""
    pairs = header.join(line_totals_per_invoice(lines), "invoice_id")
    return pairs.groupBy(F.col("site_zone").alias("zone"), "project_code").agg(
        F.sum("_line_sum").alias("erp_spend")
    )


def contractor_spend_by_zone(workorders: DataFrame) -> DataFrame:
    """Work-order spend and count by zone and contractor."""
    return workorders.groupBy("zone", "contractor_id").agg(
        F.sum("cost_sgd").alias("contractor_spend"),
        F.count(F.lit(1)).alias("workorder_count"),
    )


def fct_spend(erp: DataFrame, contractor: DataFrame) -> DataFrame:
    """Full outer join of the two spend aggregates on zone; null zones never
    match. A zone with p projects and c contractors gives p*c rows."""
    return erp.join(contractor, "zone", "full_outer").select(
        "zone", "project_code", "erp_spend", "contractor_id", "contractor_spend", "workorder_count"
    )


def invoice_line_enriched(header: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line paired with each header row of its invoice."""
    return header.join(lines, "invoice_id").select(
        "invoice_id", "site_zone", "project_code", "vendor_id", "currency",
        "line_no", "qty", "unit_cost", "line_total",
    )
