"""Reference SQL (DuckDB dialect) for the billing queries.

Each constant states, over the landed-extract tables registered as views
under their own names, what the query of the same name returns. The tests
run them with DuckDB and compare with the Spark results. They use window
ranking where the Spark plans use aggregations, so the two are independent.
"""

# A number: optionally space-padded, optionally signed decimal or scientific text.
_NUMBER = r"' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def _num(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {_NUMBER}) THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def _dec(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, {_NUMBER}) "
        f"THEN TRY_CAST(trim({expr}) AS DECIMAL(28,6)) END"
    )


BRONZE_CTE = """
billing_bronze AS (
  SELECT DISTINCT bill_no, account_id, meter_id, service_zone, customer_name, address,
         contact_number, billing_period, amount_billed, payment_status, consumption_value,
         consumption_unit, read_date, previous_reading, current_reading, remarks, tariff,
         line_no, source_file AS _source_file, landed_at AS _ingest_ts
  FROM (SELECT * FROM billing_extract UNION ALL BY NAME SELECT * FROM billing_extract_v2)
),
account_validated AS (
  SELECT *, CASE WHEN account_id IS NULL THEN 'missing_account_id' END AS _dq_reason
  FROM billing_bronze
),
billing_validated AS (
  SELECT * EXCLUDE (_rn, _dq_reason),
         CASE WHEN billing_period IS NULL THEN 'missing_billing_period'
              WHEN _rn > 1 THEN 'duplicate_account_period' END AS _dq_reason
  FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, billing_period
                                 ORDER BY _ingest_ts DESC, _source_file DESC, line_no DESC) AS _rn
    FROM account_validated WHERE _dq_reason IS NULL
  )
),
billing_transaction AS (
  SELECT account_id, billing_period, service_zone, amount_billed,
         CASE WHEN upper(payment_status) = 'PAID' THEN 'PAID'
              WHEN upper(payment_status) IN ('PEND', 'PENDING') THEN 'PENDING'
              ELSE 'OVERDUE' END AS payment_status_clean,
         """ + _num("consumption_value") + """
           / CASE WHEN consumption_unit = 'L' THEN 1000 ELSE 1 END AS consumption_value_m3,
         """ + _num("consumption_value") + """ < 0 AS is_suspect_reading
  FROM billing_validated WHERE _dq_reason IS NULL
)
"""

ACCOUNT_VALIDATED_SQL = "WITH " + BRONZE_CTE + """
SELECT _source_file, line_no, account_id, billing_period, _ingest_ts, _dq_reason
FROM account_validated
"""

BILLING_RAW_SQL = "WITH " + BRONZE_CTE + "SELECT * FROM billing_bronze"

BILLING_HEADER_EVOLUTION_SQL = "WITH " + BRONZE_CTE + """
SELECT _source_file, line_no, account_id, billing_period, amount_billed, consumption_unit, tariff
FROM billing_bronze
"""

BILLING_VALIDATED_SQL = "WITH " + BRONZE_CTE + """
SELECT _source_file, line_no, account_id, billing_period, _ingest_ts, _dq_reason
FROM billing_validated
"""

BILLING_TRANSACTION_SQL = "WITH " + BRONZE_CTE + "SELECT * FROM billing_transaction"

FCT_CONSUMPTION_BILLING_SQL = "WITH " + BRONZE_CTE + """
SELECT service_zone, billing_period,
       sum(consumption_value_m3) AS total_consumption_m3,
       CAST(sum(""" + _dec("amount_billed") + """) AS DOUBLE) AS total_billed,
       CAST(count(*) FILTER (WHERE payment_status_clean = 'OVERDUE') AS BIGINT) AS overdue_accounts,
       CAST(count(*) AS BIGINT) AS total_accounts,
       CAST(sum(CAST(is_suspect_reading AS INTEGER)) AS BIGINT) AS suspect_reading_count
FROM billing_transaction
GROUP BY service_zone, billing_period
"""

_LATEST_PER_ACCOUNT = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id
                                 ORDER BY _ingest_ts DESC, _source_file DESC, line_no DESC) AS _rn
    FROM account_validated WHERE _dq_reason IS NULL {extra}
  ) WHERE _rn = 1
"""

DIM_CUSTOMER_ACCOUNT_SQL = "WITH " + BRONZE_CTE + """
SELECT account_id, meter_id, service_zone FROM (""" + _LATEST_PER_ACCOUNT.format(extra="") + ")"

DIM_CUSTOMER_ACCOUNT_AS_OF_SQL = "WITH " + BRONZE_CTE + """
SELECT account_id, meter_id, service_zone FROM (""" + _LATEST_PER_ACCOUNT.format(
    extra="AND _ingest_ts <= TIMESTAMPTZ '2024-01-01 00:00:00+00'"
) + ")"

PII_CUSTOMER_SQL = "WITH " + BRONZE_CTE + """
SELECT account_id, customer_name, address, contact_number, _ingest_ts
FROM (""" + _LATEST_PER_ACCOUNT.format(extra="") + ")"

PII_STREAM_SQL = "WITH " + BRONZE_CTE + """
SELECT _source_file, line_no, account_id, customer_name, address, contact_number, _ingest_ts
FROM account_validated WHERE _dq_reason IS NULL
"""

_MASK = "CASE WHEN contact_number IS NULL THEN NULL ELSE 'XXXX' || right(contact_number, 4) END"

MASK_CONTACT_SQL = "WITH " + BRONZE_CTE + """
SELECT account_id, customer_name, address, """ + _MASK + """ AS contact_number
FROM (""" + _LATEST_PER_ACCOUNT.format(extra="") + ")"

MASKED_PII_READ_SQL = "WITH " + BRONZE_CTE + """
SELECT account_id, customer_name, address,
       CASE WHEN EXISTS (SELECT 1 FROM reader_groups
                         WHERE "user" = 'user_014' AND group_name = 'pii_data_reader')
            THEN contact_number ELSE """ + _MASK + """ END AS contact_number
FROM (""" + _LATEST_PER_ACCOUNT.format(extra="") + ")"

NO_NEGATIVE_CONSUMPTION_REPORT_SQL = "WITH " + BRONZE_CTE + """
SELECT 'no_negative_consumption' AS expectation,
       CAST(count(*) FILTER (WHERE consumption_value_m3 >= 0) AS BIGINT) AS passed_rows,
       CAST(count(*) FILTER (WHERE consumption_value_m3 < 0) AS BIGINT) AS failed_rows,
       CAST(count(*) FILTER (WHERE consumption_value_m3 IS NULL) AS BIGINT) AS unknown_rows,
       CAST(count(*) AS BIGINT) AS total_rows
FROM billing_transaction
"""

BILLING_LOAD_AUDIT_SQL = "WITH " + BRONZE_CTE + """,
outcomes AS (
  SELECT _source_file, _ingest_ts, _dq_reason FROM account_validated WHERE _dq_reason IS NOT NULL
  UNION ALL
  SELECT _source_file, _ingest_ts, _dq_reason FROM billing_validated
)
SELECT _source_file, max(_ingest_ts) AS _ingest_ts,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE _dq_reason = 'missing_account_id') AS BIGINT) AS missing_account_id,
       CAST(count(*) FILTER (WHERE _dq_reason = 'missing_billing_period') AS BIGINT) AS missing_billing_period,
       CAST(count(*) FILTER (WHERE _dq_reason = 'duplicate_account_period') AS BIGINT) AS duplicate_account_period,
       CAST(count(*) FILTER (WHERE _dq_reason IS NULL) AS BIGINT) AS accepted
FROM outcomes GROUP BY _source_file
"""

BILLING_EXACT_DUPLICATES_SQL = "WITH " + BRONZE_CTE + """
SELECT bill_no, account_id, billing_period, CAST(count(*) AS BIGINT) AS copies,
       min(_ingest_ts) AS first_ingest_ts, max(_ingest_ts) AS last_ingest_ts
FROM billing_bronze
GROUP BY bill_no, account_id, meter_id, service_zone, customer_name, address, contact_number,
         billing_period, amount_billed, payment_status, consumption_value, consumption_unit,
         read_date, previous_reading, current_reading, remarks, tariff
HAVING count(*) >= 2
"""

BILLING_CORRECTIONS_SQL = "WITH " + BRONZE_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, billing_period
                               ORDER BY _ingest_ts DESC, _source_file DESC, line_no DESC) AS _rn
  FROM billing_bronze WHERE account_id IS NOT NULL AND billing_period IS NOT NULL
)
SELECT account_id, billing_period, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (amount_billed, payment_status, consumption_value, consumption_unit)) AS BIGINT) AS versions,
       max(amount_billed) FILTER (WHERE _rn = 1) AS latest_amount,
       min(_ingest_ts) AS first_ingest_ts, max(_ingest_ts) AS last_ingest_ts
FROM ranked GROUP BY account_id, billing_period HAVING count(*) >= 2
"""

SUSPECT_READINGS_SQL = "WITH " + BRONZE_CTE + """
SELECT account_id, billing_period, service_zone, consumption_value_m3, payment_status_clean
FROM billing_transaction WHERE is_suspect_reading
"""

UNPARSEABLE_AMOUNTS_SQL = "WITH " + BRONZE_CTE + """
SELECT account_id, billing_period, service_zone, amount_billed
FROM billing_transaction
WHERE amount_billed IS NOT NULL AND NOT regexp_full_match(amount_billed, """ + _NUMBER + """)
"""

PAYMENT_STATUS_PROFILE_SQL = "WITH " + BRONZE_CTE + """
SELECT payment_status,
       CASE WHEN upper(payment_status) = 'PAID' THEN 'PAID'
            WHEN upper(payment_status) IN ('PEND', 'PENDING') THEN 'PENDING'
            ELSE 'OVERDUE' END AS payment_status_clean,
       CAST(count(*) AS BIGINT) AS rows
FROM billing_validated WHERE _dq_reason IS NULL GROUP BY payment_status
"""

CONSUMPTION_UNIT_PROFILE_SQL = "WITH " + BRONZE_CTE + """
SELECT consumption_unit,
       CAST(CASE WHEN consumption_unit = 'L' THEN 1000 ELSE 1 END AS BIGINT) AS divisor,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE """ + _num("consumption_value") + """ IS NULL) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE """ + _num("consumption_value") + """ < 0) AS BIGINT) AS negative
FROM billing_validated WHERE _dq_reason IS NULL GROUP BY consumption_unit
"""

ACCOUNT_BILLING_HISTORY_SQL = "WITH " + BRONZE_CTE + """
SELECT account_id, CAST(count(*) AS BIGINT) AS periods,
       min(billing_period) AS first_period, max(billing_period) AS last_period,
       CAST(sum(""" + _dec("amount_billed") + """) AS DOUBLE) AS total_billed,
       CAST(count(*) FILTER (WHERE payment_status_clean = 'OVERDUE') AS BIGINT) AS overdue_periods,
       sum(consumption_value_m3) AS total_consumption_m3
FROM billing_transaction GROUP BY account_id
"""

ACCOUNT_PERIOD_GAPS_SQL = "WITH " + BRONZE_CTE + """,
billed AS (
  SELECT DISTINCT account_id, CAST(billing_period || '-01' AS DATE) AS month
  FROM billing_transaction WHERE regexp_full_match(billing_period, '[0-9]{4}-(0[1-9]|1[0-2])')
),
spans AS (SELECT account_id, min(month) AS lo, max(month) AS hi FROM billed GROUP BY account_id),
expected AS (
  SELECT account_id, CAST(m AS DATE) AS month
  FROM spans, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m)
)
SELECT e.account_id, strftime(e.month, '%Y-%m') AS missing_period
FROM expected e ANTI JOIN billed b ON e.account_id = b.account_id AND e.month = b.month
"""

METER_CHANGES_SQL = "WITH " + BRONZE_CTE + """,
per_meter AS (
  SELECT account_id, meter_id, CAST(count(*) AS BIGINT) AS rows,
         min(_ingest_ts) AS first_ingest_ts, max(_ingest_ts) AS last_ingest_ts
  FROM billing_bronze WHERE account_id IS NOT NULL AND meter_id IS NOT NULL
  GROUP BY account_id, meter_id
)
SELECT *, CAST(count(*) OVER (PARTITION BY account_id) AS BIGINT) AS meters
FROM per_meter QUALIFY count(*) OVER (PARTITION BY account_id) >= 2
"""

# The transaction quarantine without its time of rejection.
REJECTED_TRANSACTION_ROWS_SQL = "WITH " + BRONZE_CTE + """
SELECT account_id, billing_period, service_zone, amount_billed, _dq_reason, _source_file, _ingest_ts
FROM billing_validated WHERE _dq_reason IS NOT NULL
"""

CONSUMPTION_ANOMALY_SCORES_SQL = "WITH " + BRONZE_CTE + """,
centred AS (
  SELECT account_id, billing_period, consumption_value_m3,
         count(*) OVER (PARTITION BY account_id) AS readings,
         median(consumption_value_m3) OVER (PARTITION BY account_id) AS median_m3
  FROM billing_transaction WHERE consumption_value_m3 IS NOT NULL
),
spread AS (
  SELECT account_id, 1.4826 * greatest(median(abs(consumption_value_m3 - median_m3)), 0.05 * abs(any_value(median_m3)), 0.1) AS spread_m3
  FROM centred GROUP BY account_id
)
SELECT account_id, billing_period, consumption_value_m3, readings, median_m3, spread_m3,
       (consumption_value_m3 - median_m3) / spread_m3 AS deviation,
       abs((consumption_value_m3 - median_m3) / spread_m3) > 3.5 AS is_anomaly
FROM centred JOIN spread USING (account_id)
"""

ACCOUNT_HISTORY_SQL = "WITH " + BRONZE_CTE + """,
loads AS (
  SELECT account_id, _ingest_ts, meter_id, service_zone FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, _ingest_ts ORDER BY _source_file DESC, line_no DESC) AS _rn
    FROM billing_bronze WHERE account_id IS NOT NULL
  ) WHERE _rn = 1
),
placed AS (
  SELECT *, row_number() OVER w AS _place, lag(meter_id) OVER w AS _meter, lag(service_zone) OVER w AS _zone
  FROM loads WINDOW w AS (PARTITION BY account_id ORDER BY _ingest_ts)
),
runs AS (
  SELECT *, lead(_ingest_ts) OVER (PARTITION BY account_id ORDER BY _ingest_ts) AS _next
  FROM placed WHERE _place = 1 OR _meter IS DISTINCT FROM meter_id OR _zone IS DISTINCT FROM service_zone
)
SELECT account_id, _ingest_ts AS valid_from, _next AS valid_to, meter_id, service_zone, _next IS NULL AS is_current
FROM runs
"""

# Each month's summary afresh, from all rows landed by its end.
BILLING_SUMMARY_HISTORY_SQL = "WITH " + BRONZE_CTE + """,
landed AS (SELECT *, strftime(_ingest_ts AT TIME ZONE 'UTC', '%Y-%m') AS _month FROM billing_bronze),
stood AS (
  SELECT m.as_of_month, b.*, row_number() OVER (
           PARTITION BY m.as_of_month, account_id, billing_period
           ORDER BY _ingest_ts DESC, _source_file DESC, line_no DESC) AS _rn
  FROM landed b JOIN (SELECT DISTINCT _month AS as_of_month FROM landed) m ON b._month <= m.as_of_month
  WHERE account_id IS NOT NULL AND billing_period IS NOT NULL
)
SELECT as_of_month, service_zone, billing_period,
       sum(""" + _num("consumption_value") + """ / CASE WHEN consumption_unit = 'L' THEN 1000 ELSE 1 END) AS total_consumption_m3,
       CAST(sum(""" + _dec("amount_billed") + """) AS DOUBLE) AS total_billed,
       count(*) FILTER (WHERE payment_status IS NULL OR upper(payment_status) NOT IN ('PAID', 'PEND', 'PENDING')) AS overdue_accounts,
       count(*) AS total_accounts,
       CAST(sum(CAST(""" + _num("consumption_value") + """ < 0 AS INTEGER)) AS BIGINT) AS suspect_reading_count
FROM stood WHERE _rn = 1
GROUP BY as_of_month, service_zone, billing_period
"""

OVERDUE_NEXT_PERIOD_SQL = """
WITH accepted AS (
  SELECT account_id, billing_period, """ + _num("amount_billed") + """ AS amount,
         payment_status IS NULL OR upper(payment_status) NOT IN ('PAID', 'PEND', 'PENDING') AS overdue
  FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, billing_period
                                 ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS _rn
    FROM billing_extract_district WHERE account_id IS NOT NULL
  ) WHERE _rn = 1 AND regexp_full_match(billing_period, '[0-9]{4}-?(0[1-9]|1[0-2])')
),
months AS (
  SELECT account_id, left(billing_period, 4) || '-' || right(billing_period, 2) AS month,
         max(length(billing_period)) AS form
  FROM accepted GROUP BY ALL
),
billed AS (
  SELECT m.account_id, m.month, a.amount, a.overdue, row_number() OVER (PARTITION BY m.account_id ORDER BY m.month) AS place
  FROM months m JOIN accepted a ON a.account_id = m.account_id AND length(a.billing_period) = m.form
       AND left(a.billing_period, 4) || '-' || right(a.billing_period, 2) = m.month
)
SELECT b.account_id, b.month, any_value(n.month) AS next_month, any_value(n.overdue) AS overdue_next,
       any_value(n.month) >= '2024-01' AS held_out, count(*) AS billed_months,
       count(*) FILTER (WHERE p.overdue) AS overdue_months,
       b.place - coalesce(max(p.place) FILTER (WHERE NOT p.overdue), 0) AS overdue_streak, avg(p.amount) AS mean_billed
FROM billed b JOIN billed p ON p.account_id = b.account_id AND p.place <= b.place
LEFT JOIN billed n ON n.account_id = b.account_id AND n.place = b.place + 1
GROUP BY b.account_id, b.month, b.place
"""
