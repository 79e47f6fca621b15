"""Reference SQL (DuckDB dialect) for the finance queries.

Each constant states, over the landed-extract tables registered as views
under their own names, what the query of the same name returns. The joins
here pair every header row with every line row; the Spark plans
pre-aggregate lines per invoice first, so the two are independent.
"""

_NUMBER = r"' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def _num(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {_NUMBER}) THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def _date(expr: str, shape: str, fmt: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{shape}') THEN CAST(try_strptime({expr}, '{fmt}') AS DATE) END"


FINANCE_CTE = """
invoice_exploded AS (
  SELECT inv.invoice_id AS invoice_id, inv.cost_center AS cost_center,
         inv.vendor.id AS vendor_id, inv.vendor.name AS vendor_name,
         inv.site_zone AS site_zone, inv.currency AS currency_raw,
         inv.invoice_date AS invoice_date, inv.project_code AS project_code,
         inv.line_items AS line_items, _source_file, _ingest_ts,
         CASE WHEN inv.invoice_id IS NULL THEN 'missing_invoice_id' END AS _dq_reason
  FROM (SELECT unnest(data) AS inv, source_file AS _source_file, landed_at AS _ingest_ts
        FROM invoice_pages)
),
invoice_header AS (
  SELECT invoice_id, cost_center, vendor_id, vendor_name, site_zone, invoice_date, project_code,
         CASE WHEN currency_raw IS NULL OR currency_raw = '' THEN 'SGD' ELSE currency_raw END AS currency,
         (currency_raw IS NULL OR currency_raw = '') AS currency_is_inferred
  FROM invoice_exploded WHERE _dq_reason IS NULL
),
invoice_line_item AS (
  SELECT invoice_id, li.line_no AS line_no, li.description AS description, li.qty AS qty,
         li.unit_cost AS unit_cost, li.qty * li.unit_cost AS line_total
  FROM (SELECT invoice_id, unnest(line_items) AS li FROM invoice_exploded WHERE _dq_reason IS NULL)
),
contractor_reconciled AS (
  SELECT *, CASE WHEN work_order_id IS NULL THEN 'missing_work_order_id'
                 WHEN completion_date IS NULL THEN 'unparseable_completion_date'
                 WHEN cost_sgd IS NULL THEN 'unparseable_cost' END AS _dq_reason
  FROM (
    SELECT work_order_id, site_location AS zone, work_description AS description,
           """ + _date("date_completed", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d") + """ AS completion_date,
           """ + _num("cost_sgd") + """ AS cost_sgd, 'A' AS contractor_id,
           source_file AS _source_file, landed_at AS _ingest_ts
    FROM (SELECT DISTINCT * FROM contractor_a_workorders)
    UNION ALL
    SELECT WO_Number, Location, "Desc",
           """ + _date("CompletionDate", "[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y") + """,
           """ + _num("Amount") + """, 'B', source_file, landed_at
    FROM (SELECT DISTINCT * FROM contractor_b_workorders)
    UNION ALL
    SELECT id, loc_id, notes,
           """ + _date("completed_on", "[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d") + """,
           """ + _num("regexp_extract(charge, '[0-9.]+', 0)") + """, 'C', source_file, landed_at
    FROM (SELECT DISTINCT * FROM contractor_c_workorders)
  )
),
contractor_workorder AS (SELECT * FROM contractor_reconciled WHERE _dq_reason IS NULL),
pairs AS (
  SELECT h.*, l.line_no, l.description, l.qty, l.unit_cost, l.line_total
  FROM invoice_header h JOIN invoice_line_item l ON h.invoice_id = l.invoice_id
),
erp AS (
  SELECT site_zone AS zone, project_code, sum(line_total) AS erp_spend
  FROM pairs GROUP BY site_zone, project_code
),
contractor AS (
  SELECT zone, contractor_id, sum(cost_sgd) AS contractor_spend,
         CAST(count(*) AS BIGINT) AS workorder_count
  FROM contractor_workorder GROUP BY zone, contractor_id
)
"""


def _q(body: str) -> str:
    return "WITH " + FINANCE_CTE + body


INVOICE_EXPLODED_SQL = _q("SELECT * FROM invoice_exploded")
INVOICE_HEADER_SQL = _q("SELECT * FROM invoice_header")
INVOICE_LINE_ITEM_SQL = _q("SELECT * FROM invoice_line_item")
DIM_VENDOR_SQL = _q("SELECT DISTINCT vendor_id, vendor_name FROM invoice_exploded WHERE _dq_reason IS NULL")
CONTRACTOR_RECONCILED_SQL = _q("SELECT * FROM contractor_reconciled")
CONTRACTOR_WORKORDER_SQL = _q("SELECT * FROM contractor_workorder")
ERP_SPEND_BY_ZONE_PROJECT_SQL = _q("SELECT * FROM erp")
CONTRACTOR_SPEND_BY_ZONE_SQL = _q("SELECT * FROM contractor")

FCT_SPEND_SQL = _q("""
SELECT coalesce(e.zone, c.zone) AS zone, e.project_code, e.erp_spend,
       c.contractor_id, c.contractor_spend, c.workorder_count
FROM erp e FULL OUTER JOIN contractor c ON e.zone = c.zone
""")

INVOICE_LINE_ENRICHED_SQL = _q("""
SELECT invoice_id, site_zone, project_code, vendor_id, currency, line_no, qty, unit_cost, line_total
FROM pairs
""")

ERP_INVOICE_RAW_SQL = "SELECT meta, data, source_file AS _source_file, landed_at AS _ingest_ts FROM invoice_pages"


def _raw(table: str, cols: str, cid: str) -> str:
    return (
        f"SELECT DISTINCT {cols}, line_no, '{cid}' AS contractor_id, source_file AS _source_file, "
        f"landed_at AS _ingest_ts FROM {table}"
    )


CONTRACTOR_A_RAW_SQL = _raw(
    "contractor_a_workorders", "work_order_id, site_location, work_description, date_completed, cost_sgd", "A"
)
CONTRACTOR_B_RAW_SQL = _raw("contractor_b_workorders", 'WO_Number, Location, "Desc", CompletionDate, Amount', "B")
CONTRACTOR_C_RAW_SQL = _raw("contractor_c_workorders", "id, loc_id, notes, completed_on, charge", "C")

_LATEST_DELIVERY = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY _ingest_ts DESC, _source_file DESC) AS _rn
    FROM invoice_exploded WHERE _dq_reason IS NULL
  ) WHERE _rn = 1
)
"""

INVOICE_HEADER_LATEST_SQL = _q("," + _LATEST_DELIVERY + """
SELECT invoice_id, cost_center, vendor_id, vendor_name, site_zone, invoice_date, project_code,
       CASE WHEN currency_raw IS NULL OR currency_raw = '' THEN 'SGD' ELSE currency_raw END AS currency,
       (currency_raw IS NULL OR currency_raw = '') AS currency_is_inferred, _source_file
FROM latest
""")

ERP_SPEND_DEDUPLICATED_SQL = _q("," + _LATEST_DELIVERY + """
SELECT site_zone AS zone, project_code, sum(li.qty * li.unit_cost) AS erp_spend,
       CAST(count(DISTINCT invoice_id) AS BIGINT) AS invoices, CAST(count(*) AS BIGINT) AS lines
FROM (SELECT invoice_id, site_zone, project_code, unnest(line_items) AS li FROM latest)
GROUP BY site_zone, project_code
""")

TOP_CONTRACTOR_BY_ZONE_SQL = _q("""
SELECT zone, contractor_id, contractor_spend, workorder_count,
       CASE WHEN total <> 0 THEN contractor_spend / total END AS share
FROM (
  SELECT *, row_number() OVER (PARTITION BY zone ORDER BY contractor_spend DESC, contractor_id ASC) AS _rn,
         sum(contractor_spend) OVER (PARTITION BY zone) AS total
  FROM contractor WHERE zone IS NOT NULL
) WHERE _rn = 1
""")

ZONE_SPEND_RECONCILIATION_SQL = _q("""
SELECT coalesce(e.zone, c.zone) AS zone, e.erp_spend, c.contractor_spend, c.workorder_count
FROM (SELECT zone, sum(erp_spend) AS erp_spend FROM erp GROUP BY zone) e
FULL OUTER JOIN (SELECT zone, sum(contractor_spend) AS contractor_spend,
                        CAST(sum(workorder_count) AS BIGINT) AS workorder_count
                 FROM contractor GROUP BY zone) c
ON e.zone IS NOT DISTINCT FROM c.zone
""")

ERP_SPEND_BY_VENDOR_SQL = _q("""
SELECT vendor_id, sum(line_total) AS erp_spend, CAST(count(DISTINCT invoice_id) AS BIGINT) AS invoices,
       CAST(count(*) AS BIGINT) AS lines
FROM pairs GROUP BY vendor_id
""")

ERP_SPEND_BY_CURRENCY_SQL = _q("""
SELECT currency, sum(line_total) AS erp_spend,
       CAST(count(*) FILTER (WHERE currency_is_inferred) AS BIGINT) AS inferred_lines,
       CAST(count(*) AS BIGINT) AS lines
FROM pairs GROUP BY currency
""")

WORKORDER_MONTHLY_SPEND_SQL = _q("""
SELECT contractor_id, strftime(completion_date, '%Y-%m') AS month, sum(cost_sgd) AS spend,
       CAST(count(*) AS BIGINT) AS workorders, CAST(count(DISTINCT work_order_id) AS BIGINT) AS distinct_ids
FROM contractor_workorder GROUP BY ALL
""")

WORKORDER_DUPLICATE_IDS_SQL = _q("""
SELECT contractor_id, work_order_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT cost_sgd) AS BIGINT) AS distinct_costs,
       min(cost_sgd) AS min_cost, max(cost_sgd) AS max_cost, max(_ingest_ts) AS last_ingest_ts
FROM contractor_workorder GROUP BY contractor_id, work_order_id HAVING count(*) >= 2
""")

INVOICE_REPLAYS_SQL = _q("""
SELECT invoice_id, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT _source_file) AS BIGINT) AS files,
       min(_ingest_ts) AS first_ingest_ts, max(_ingest_ts) AS last_ingest_ts,
       CAST(count(*) * count(*) AS BIGINT) AS fanout
FROM invoice_exploded WHERE _dq_reason IS NULL GROUP BY invoice_id HAVING count(*) >= 2
""")

INVOICES_WITHOUT_LINES_SQL = _q("""
SELECT invoice_id, site_zone, project_code, _source_file,
       CASE WHEN line_items IS NULL THEN 'null' ELSE 'empty' END AS line_items_state
FROM invoice_exploded
WHERE _dq_reason IS NULL AND (line_items IS NULL OR len(line_items) = 0)
""")

VENDOR_NAME_CONFLICTS_SQL = _q("""
SELECT vendor_id, CAST(count(*) AS BIGINT) AS name_count,
       list_sort(list(vendor_name) FILTER (WHERE vendor_name IS NOT NULL)) AS names
FROM (SELECT DISTINCT vendor_id, vendor_name FROM invoice_exploded WHERE _dq_reason IS NULL)
WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) >= 2
""")

INVOICE_CURRENCY_PROFILE_SQL = _q("""
SELECT currency_raw,
       CASE WHEN currency_raw IS NULL OR currency_raw = '' THEN 'SGD' ELSE currency_raw END AS currency,
       (currency_raw IS NULL OR currency_raw = '') AS currency_is_inferred,
       CAST(count(*) AS BIGINT) AS invoices
FROM invoice_exploded WHERE _dq_reason IS NULL GROUP BY currency_raw
""")

CONTRACTOR_COST_EXTRACTION_AUDIT_SQL = """
SELECT charge, """ + _num("regexp_extract(charge, '[0-9.]+', 0)") + """ AS cost_sgd,
       CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM contractor_c_workorders)
WHERE charge IS NOT NULL AND NOT regexp_full_match(charge, '[0-9.]*')
GROUP BY charge
"""

ZONE_COVERAGE_SQL = _q("""
SELECT zone, CAST(sum(i) AS BIGINT) AS invoices, CAST(sum(w) AS BIGINT) AS workorders,
       sum(i) > 0 AS in_erp, sum(w) > 0 AS in_contractor
FROM (SELECT site_zone AS zone, 1 AS i, 0 AS w FROM invoice_header
      UNION ALL SELECT zone, 0, 1 FROM contractor_workorder)
GROUP BY zone
""")

INVOICE_LINE_DUPLICATES_SQL = _q(""",
deliveries AS (SELECT row_number() OVER () AS delivery, * FROM invoice_exploded WHERE invoice_id IS NOT NULL),
lines AS (SELECT delivery, invoice_id, _source_file, unnest(line_items) AS li FROM deliveries)
SELECT invoice_id, _source_file, li.line_no AS line_no, count(*) AS lines,
       count(DISTINCT (li.description, li.qty, li.unit_cost)) AS distinct_lines,
       count(DISTINCT coalesce('=' || li.description, '')) > 1 AS description_differs,
       count(DISTINCT coalesce('=' || li.qty, '')) > 1 AS qty_differs,
       count(DISTINCT coalesce('=' || li.unit_cost, '')) > 1 AS unit_cost_differs,
       sum(li.qty * li.unit_cost) AS total
FROM lines WHERE li.line_no IS NOT NULL
GROUP BY delivery, invoice_id, _source_file, li.line_no HAVING count(*) > 1
""")


def _corrected(table: str, cid: str, names: str, dates: list[tuple[str, str]], plain_cost: str) -> str:
    """One contractor's rows; ``names`` lists its id, zone, description, date and cost columns."""
    order, zone, description, date, cost = names.split()
    read = ", ".join(_date(date, shape, fmt) for shape, fmt in dates)
    return f"""
SELECT '{cid}' AS contractor_id, {order} AS work_order_id, {zone} AS zone, "{description}" AS description,
       coalesce({read}) AS completion_date,
       TRY_CAST(nullif(regexp_extract(replace({cost}, ',', ''), '-?[0-9]+([.][0-9]+)?', 0), '') AS DOUBLE) AS cost_sgd,
       {plain_cost} AS reconciled_cost, source_file AS _source_file, landed_at AS _ingest_ts, line_no
FROM {table}"""


_YMD = ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d")

CONTRACTOR_WORKORDER_CORRECTED_SQL = "SELECT * EXCLUDE (line_no, _rn) FROM (SELECT *, row_number() OVER (" \
    "PARTITION BY contractor_id, work_order_id ORDER BY _ingest_ts DESC, _source_file DESC, line_no DESC) AS _rn FROM (" + \
    " UNION ALL ".join([
        _corrected("contractor_a_workorders", "A", "work_order_id site_location work_description date_completed cost_sgd",
                   [_YMD], _num("cost_sgd")),
        _corrected("contractor_b_workorders", "B", "WO_Number Location Desc CompletionDate Amount",
                   [("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"), _YMD], _num("Amount")),
        _corrected("contractor_c_workorders", "C", "id loc_id notes completed_on charge",
                   [("[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "%Y/%m/%d")], _num("regexp_extract(charge, '[0-9.]+', 0)")),
    ]) + """
) WHERE work_order_id IS NOT NULL AND completion_date IS NOT NULL AND cost_sgd IS NOT NULL) WHERE _rn = 1"""
