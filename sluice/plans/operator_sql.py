"""Reference SQL (DuckDB dialect) for the single-operator queries."""

from sluice.plans.billing_sql import BRONZE_CTE, _num
from sluice.plans.finance_sql import FINANCE_CTE, _date

SCAN_TABLE_SQL = "SELECT * FROM billing_extract"

FILTER_ROWS_SQL = "WITH " + BRONZE_CTE + "SELECT * FROM billing_bronze WHERE account_id IS NOT NULL"

PII_SPLIT_SQL = "WITH " + BRONZE_CTE + """
SELECT * EXCLUDE (customer_name, address, contact_number) FROM billing_bronze
"""

PROJECT_RENAME_SQL = """
SELECT WO_Number AS work_order_id, Location AS zone, "Desc" AS description,
       CompletionDate AS completion_date_text, Amount AS cost_text, 'B' AS contractor_id,
       source_file AS _source_file
FROM (SELECT DISTINCT * FROM contractor_b_workorders)
"""

PARSE_NUMBER_PROFILE_SQL = "WITH " + BRONZE_CTE + """
SELECT amount_billed, """ + _num("amount_billed") + """ AS amount, CAST(count(*) AS BIGINT) AS rows
FROM billing_bronze GROUP BY amount_billed
"""


def _date_profile(cid: str, table: str, column: str, shape: str, strp: str, fmt: str) -> str:
    return f"""
SELECT '{cid}' AS contractor_id, {column} AS date_text, '{fmt}' AS date_format,
       {_date(column, shape, strp)} AS completion_date, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM {table}) GROUP BY {column}
"""


PARSE_DATE_PROFILE_SQL = (
    _date_profile("A", "contractor_a_workorders", "date_completed", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d", "yyyy-MM-dd")
    + " UNION ALL "
    + _date_profile("B", "contractor_b_workorders", "CompletionDate", "[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y", "dd/MM/yyyy")
    + " UNION ALL "
    + _date_profile("C", "contractor_c_workorders", "completed_on", "[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d", "yyyy/MM/dd")
)

INGEST_LINEAGE_SQL = "WITH " + BRONZE_CTE + """
SELECT _source_file, max(_ingest_ts) AS _ingest_ts, CAST(count(*) AS BIGINT) AS rows
FROM billing_bronze GROUP BY _source_file
"""

INGEST_MULTI_SOURCE_SQL = """
SELECT 'A' AS contractor_id, work_order_id AS native_id, line_no, source_file AS _source_file,
       landed_at AS _ingest_ts FROM (SELECT DISTINCT * FROM contractor_a_workorders)
UNION ALL
SELECT 'B', WO_Number, line_no, source_file, landed_at FROM (SELECT DISTINCT * FROM contractor_b_workorders)
UNION ALL
SELECT 'C', id, line_no, source_file, landed_at FROM (SELECT DISTINCT * FROM contractor_c_workorders)
"""

QUARANTINE_SUMMARY_SQL = "WITH " + BRONZE_CTE + "," + FINANCE_CTE + """
SELECT reject_table, _dq_reason, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'reject_customer_raw' AS reject_table, _dq_reason FROM account_validated WHERE _dq_reason IS NOT NULL
  UNION ALL
  SELECT 'reject_billing_transaction', _dq_reason FROM billing_validated WHERE _dq_reason IS NOT NULL
  UNION ALL
  SELECT 'reject_invoice', _dq_reason FROM invoice_exploded WHERE _dq_reason IS NOT NULL
  UNION ALL
  SELECT 'reject_contractor_workorder', _dq_reason FROM contractor_reconciled WHERE _dq_reason IS NOT NULL
) GROUP BY reject_table, _dq_reason
"""
