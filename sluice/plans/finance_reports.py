"""Analysis and data-quality reports over the finance datasets.

They expose what the spend summary hides: replayed invoices and their
fan-out, invoices without lines, currencies added without conversion, zone
names that can never match, vendors under several names or ids, and
duplicate work orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import default_with_flag, extract_number
from sluice.operators import components_by_shared_key, keep_latest, valid_rows
from sluice.plans.finance import (
    INVOICE_DESCRIPTIVE,
    LINE_FIELDS,
    line_totals_per_invoice,
)
from sluice.operators.reshape import explode_records
from sluice.sources.deliveries import json_object

# Latest delivery of an invoice: greatest load time, then page file path.
DELIVERY_ORDER = ("_ingest_ts", "_source_file")

# A charge that is plain digits and dots needs no extraction.
PLAIN_COST_PATTERN = r"^[0-9.]*$"

# Leading or trailing white space, Unicode-aware.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def latest_deliveries(exploded: DataFrame) -> DataFrame:
    """Per invoice id, the invoice row of its latest delivery (remaining ties
    are broken by the row's own values, so the choice is deterministic)."""
    values = [*INVOICE_DESCRIPTIVE, "currency_raw", "line_items"]
    return keep_latest(valid_rows(exploded), ["invoice_id"], DELIVERY_ORDER, [*DELIVERY_ORDER, *values])


def invoice_header_latest(exploded: DataFrame) -> DataFrame:
    """Invoice headers at one row per invoice id, from the latest delivery."""
    currency, inferred = default_with_flag("currency_raw", "SGD")
    return latest_deliveries(exploded).select(
        "invoice_id", *INVOICE_DESCRIPTIVE,
        currency.alias("currency"), inferred.alias("currency_is_inferred"), "_source_file",
    )


def erp_spend_deduplicated(exploded: DataFrame) -> DataFrame:
    """ERP spend by zone and project counting each invoice once, from the
    line items of its latest delivery."""
    lines = explode_records(
        latest_deliveries(exploded), "line_items", LINE_FIELDS,
        keep=("invoice_id", "site_zone", "project_code"),
    )
    return lines.groupBy(F.col("site_zone").alias("zone"), "project_code").agg(
        F.sum(F.col("qty") * F.col("unit_cost")).alias("erp_spend"),
        F.count_distinct("invoice_id").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_contractor_by_zone(contractor_spend: DataFrame) -> DataFrame:
    """Per zone, the contractor with the largest spend (ties: smallest id)
    and its share of the zone's contractor spend.

    The input is already aggregated to zone x contractor, so each window
    partition holds one row per contractor of a zone.
    """
    rows = contractor_spend.where(F.col("zone").isNotNull())
    by_zone = Window.partitionBy("zone")
    ranked = rows.select(
        "*",
        F.row_number().over(by_zone.orderBy(F.col("contractor_spend").desc(), F.col("contractor_id").asc())).alias("_rank"),
        F.sum("contractor_spend").over(by_zone).alias("_zone_total"),
    )
    return ranked.where(F.col("_rank") == 1).select(
        "zone", "contractor_id", "contractor_spend", "workorder_count",
        F.when(F.col("_zone_total") != 0, F.col("contractor_spend") / F.col("_zone_total")).alias("share"),
    )


def zone_spend_reconciliation(erp: DataFrame, contractor: DataFrame) -> DataFrame:
    """ERP and contractor spend per zone, side by side, with null zones as one
    row and nothing repeated."""
    e = erp.groupBy("zone").agg(F.sum("erp_spend").alias("erp_spend"))
    c = contractor.groupBy(F.col("zone").alias("c_zone")).agg(
        F.sum("contractor_spend").alias("contractor_spend"),
        F.sum("workorder_count").alias("workorder_count"),
    )
    joined = e.join(c, e["zone"].eqNullSafe(c["c_zone"]), "full_outer")
    return joined.select(
        F.coalesce("zone", "c_zone").alias("zone"), "erp_spend", "contractor_spend", "workorder_count"
    )


def _pairs_per_header(header: DataFrame, lines: DataFrame) -> DataFrame:
    return header.join(line_totals_per_invoice(lines), "invoice_id")


def erp_spend_by_vendor(header: DataFrame, lines: DataFrame) -> DataFrame:
    """Spend, distinct invoices and header-line pairs per vendor id."""
    return _pairs_per_header(header, lines).groupBy("vendor_id").agg(
        F.sum("_line_sum").alias("erp_spend"),
        F.count_distinct("invoice_id").alias("invoices"),
        F.sum("_lines").alias("lines"),
    )


def erp_spend_by_currency(header: DataFrame, lines: DataFrame) -> DataFrame:
    """Spend and header-line pairs per invoice currency, as added unconverted."""
    return _pairs_per_header(header, lines).groupBy("currency").agg(
        F.sum("_line_sum").alias("erp_spend"),
        F.sum(F.when(F.col("currency_is_inferred"), F.col("_lines")).otherwise(F.lit(0))).alias("inferred_lines"),
        F.sum("_lines").alias("lines"),
    )


def workorder_monthly_spend(workorders: DataFrame) -> DataFrame:
    """Work-order spend, rows and distinct ids per contractor and month."""
    return workorders.groupBy(
        "contractor_id", F.date_format("completion_date", "yyyy-MM").alias("month")
    ).agg(
        F.sum("cost_sgd").alias("spend"),
        F.count(F.lit(1)).alias("workorders"),
        F.count_distinct("work_order_id").alias("distinct_ids"),
    )


def workorder_duplicate_ids(workorders: DataFrame) -> DataFrame:
    """Accepted work orders that occur more than once for one contractor."""
    groups = workorders.groupBy("contractor_id", "work_order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cost_sgd").alias("distinct_costs"),
        F.min("cost_sgd").alias("min_cost"),
        F.max("cost_sgd").alias("max_cost"),
        F.max("_ingest_ts").alias("last_ingest_ts"),
    )
    return groups.where(F.col("rows") >= 2)


def invoice_replays(exploded: DataFrame) -> DataFrame:
    """Invoices delivered more than once, and the factor by which their lines
    enter the header-line join."""
    groups = valid_rows(exploded).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("_source_file").alias("files"),
        F.min("_ingest_ts").alias("first_ingest_ts"),
        F.max("_ingest_ts").alias("last_ingest_ts"),
    )
    return groups.where(F.col("deliveries") >= 2).withColumn(
        "fanout", F.col("deliveries") * F.col("deliveries")
    )


def invoices_without_lines(exploded: DataFrame) -> DataFrame:
    """Invoices with an id whose line items are null or empty."""
    items = F.col("line_items")
    return valid_rows(exploded).where(items.isNull() | (F.size(items) == 0)).select(
        "invoice_id", "site_zone", "project_code", "_source_file",
        F.when(items.isNull(), F.lit("null")).otherwise(F.lit("empty")).alias("line_items_state"),
    )


def vendor_name_conflicts(vendors: DataFrame) -> DataFrame:
    """Vendor ids listed under more than one name spelling.

    The input is the distinct (id, name) table, so each id's set of names is
    bounded by its spellings.
    """
    groups = vendors.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.array_sort(F.collect_set("vendor_name")).alias("names"),
    )
    return groups.where(F.col("name_count") >= 2)


def invoice_currency_profile(exploded: DataFrame) -> DataFrame:
    """Each raw currency text of invoices with an id, what it became, count."""
    counts = valid_rows(exploded).groupBy("currency_raw").agg(F.count(F.lit(1)).alias("invoices"))
    currency, inferred = default_with_flag("currency_raw", "SGD")
    return counts.select(
        "currency_raw", currency.alias("currency"), inferred.alias("currency_is_inferred"), "invoices"
    )


def contractor_cost_extraction_audit(raw_c: DataFrame, cost_column: str = "charge") -> DataFrame:
    """Each non-plain cost text of a free-text cost feed and the cost taken
    from it."""
    charge = F.col(cost_column)
    counts = raw_c.where(charge.isNotNull() & ~charge.rlike(PLAIN_COST_PATTERN)).groupBy(
        charge.alias("charge")
    ).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("charge", extract_number("charge").alias("cost_sgd"), "rows")


def zone_coverage(header: DataFrame, workorders: DataFrame) -> DataFrame:
    """Zone names of invoices and of work orders, with how often each occurs
    on either side (null zones together as one row)."""
    uses = header.select(
        F.col("site_zone").alias("zone"), F.lit(1).alias("i"), F.lit(0).alias("w")
    ).unionByName(workorders.select("zone", F.lit(0).alias("i"), F.lit(1).alias("w")))
    counts = uses.groupBy("zone").agg(
        F.sum("i").cast("bigint").alias("invoices"), F.sum("w").cast("bigint").alias("workorders")
    )
    return counts.select(
        "zone", "invoices", "workorders",
        (F.col("invoices") > 0).alias("in_erp"), (F.col("workorders") > 0).alias("in_contractor"),
    )


def normalized_vendor_name(name) -> F.Column:
    """Vendor name without edge white space, lower-cased."""
    return F.lower(F.regexp_replace(name, EDGE_SPACE_PATTERN, ""))


def vendor_identity_components(exploded: DataFrame) -> DataFrame:
    """Vendor ids linked, transitively, by sharing a normalized name."""
    rows = valid_rows(exploded).where(F.col("vendor_id").isNotNull() & F.col("vendor_name").isNotNull())
    norm = normalized_vendor_name(F.col("vendor_name"))
    edges = rows.select("vendor_id", norm.alias("name_key")).where(F.col("name_key") != "")
    return components_by_shared_key(edges, "vendor_id", "name_key", nodes=rows.select("vendor_id"))


def invoice_line_duplicates(pages: DataFrame) -> DataFrame:
    """Line numbers that repeat within one delivery of an invoice, and how the
    repeated lines differ. A delivery is one place in one page file."""
    invoices = pages.select("_source_file", F.posexplode("data").alias("_place", "inv")).where("inv.invoice_id is not null")
    lines = invoices.select("_source_file", "_place", "inv.invoice_id", F.explode("inv.line_items").alias("line"))
    fields = ["description", "qty", "unit_cost"]
    lines = lines.select("_source_file", "_place", "invoice_id", *[f"line.{c}" for c in ("line_no", *fields)]).where("line_no is not null")
    # Two or more values: unequal ones, or some null and some not.
    differs = [((F.min(c) != F.max(c)) | F.count(c).between(1, F.count("*") - 1)).alias(f"{c}_differs") for c in fields]
    repeated = lines.groupBy("_source_file", "_place", "invoice_id", "line_no").agg(
        F.count("*").alias("lines"), F.count_distinct(F.struct(*fields)).alias("distinct_lines"),
        *[F.coalesce(d, F.lit(False)).alias(f"{c}_differs") for c, d in zip(fields, differs)],
        F.sum(F.col("qty") * F.col("unit_cost")).alias("total"),
    )
    return repeated.where("lines > 1").select(
        "invoice_id", "_source_file", "line_no", "lines", "distinct_lines", *[f"{c}_differs" for c in fields], "total"
    )


def invoice_page_lines(pages: DataFrame) -> DataFrame:
    """Every line item of invoice pages kept as text (_source_file, _ingest_ts, content).

    An invoice without lines, a page without invoices and an unreadable page give
    one row each; ``corrupt_text`` is the content of an unreadable page.
    Positions count from 1. Fields are looked up in the text itself, so those
    that only later pages carry need no change of schema.
    """
    lineage = ["_source_file", "_ingest_ts"]
    read = pages.select(*lineage, "content", json_object("content").alias("page"))
    invoices = read.select(
        *lineage, F.when(F.col("page").isNull(), F.col("content")).alias("corrupt_text"),
        F.posexplode_outer(F.try_variant_get("page", "$.data", "array<variant>")).alias("invoice_pos", "invoice"),
    )
    lines = invoices.select("*", F.posexplode_outer(F.try_variant_get("invoice", "$.line_items", "array<variant>")).alias("line_pos", "line"))
    of = lambda record, name, kind="string": F.try_variant_get(record, f"$.{name}", kind)
    return lines.select(
        *lineage, *[(F.col(c) + 1).cast("long").alias(c) for c in ("invoice_pos", "line_pos")],
        of("invoice", "invoice_id").alias("invoice_id"),
        *[of("invoice", f"vendor.{c}").alias(f"vendor_{c}") for c in ("id", "name", "country")],
        *[of("invoice", c).alias(c) for c in ("site_zone", "currency", "payment_terms")],
        of("line", "line_no", "long").alias("line_no"), of("line", "description").alias("description"),
        *[of("line", c, "double").alias(c) for c in ("qty", "unit_cost")], of("line", "tax_code").alias("tax_code"), "corrupt_text",
    )


def invoice_field_values(pages: DataFrame, name: str) -> DataFrame:
    """What a field of the invoices holds, whatever type its values have from page to page.

    One row per invoice with its place in the page (from 1), the value's type
    ('null', 'number', 'text', 'object', 'list' or 'boolean') and the value itself as
    a number, as text or as a variant object; null under the other types.
    """
    invoices = pages.select(
        "_source_file", "_ingest_ts", F.posexplode("data").alias("place", "invoice")
    ).select("_source_file", "_ingest_ts", (F.col("place") + 1).cast("long").alias("invoice_pos"), "invoice.invoice_id", F.to_variant_object(F.struct(F.col("invoice")[name].alias("value"))).alias("held"))
    kind = F.regexp_extract(F.schema_of_variant(F.try_variant_get("held", "$.value", "variant")), "^[A-Z]+", 0)
    names = {"STRING": "text", "OBJECT": "object", "ARRAY": "list", "BOOLEAN": "boolean", "BIGINT": "number", "DOUBLE": "number", "DECIMAL": "number", "FLOAT": "number"}
    types = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    typed = invoices.withColumn("type", F.coalesce(F.try_element_at(types, kind), F.lit("null")))
    value = lambda type, read_as: F.when(F.col("type") == type, F.try_variant_get("held", "$.value", read_as))
    return typed.select(
        "_source_file", "_ingest_ts", "invoice_pos", "invoice_id", "type",
        value("number", "double").alias("number"), value("text", "string").alias("text"), value("object", "variant").alias("object"),
    )
