"""DuckDB SQL that states what each job returns, written independently of Spark.

The tests run these statements in DuckDB over the same raw parquet tables,
registered as views named bronze_customer, bronze_merchant,
bronze_transaction and bronze_transaction_log, and compare the answers with
the Spark jobs. Each constant is one complete SELECT named for what it
computes; larger ones nest the smaller ones as subqueries.

Half-up rounding of ratios is done on integers, ((2 * n + d) // (2 * d)), so
the check does not depend on floating point.
"""

from __future__ import annotations

from paylake.schemas import CUSTOMER, MERCHANT, TRANSACTION, TRANSACTION_LOG

METHODS = "'CREDIT_CARD','DEBIT_CARD','PAYPAL','APPLE_PAY','GOOGLE_PAY','BANK_TRANSFER'"
CURRENCIES = "'USD','EUR','GBP','JPY','CAD','AUD'"
STATUSES = "'APPROVED','DECLINED','TIMED_OUT','FRAUD_DETECTED','ERROR'"


def _tiebreak(schema, taken):
    return ", ".join(f"{c} DESC NULLS LAST" for c in schema.fieldNames() if c not in taken)


def _latest(table, schema, key, recency, nulls):
    order = ", ".join(f"{c} DESC NULLS {nulls}" for c in recency)
    return (
        f"SELECT * EXCLUDE (rn__) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY {order}, {_tiebreak(schema, {key, *recency})}) AS rn__ FROM {table}) WHERE rn__ = 1"
    )


def _pct(num, den, places=2):
    """Half-up rounded 100 * num / den for non-negative integers; NULL when den is 0."""
    scale = 10**places
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE ((2 * 100 * {scale} * ({num}) + ({den})) // (2 * ({den}))) / {float(scale)} END"


def _avg(total, count, places=2):
    """Half-up rounded mean of a non-negative decimal total with 2 places."""
    cents = f"CAST(round(({total}) * 100) AS HUGEINT)"
    return f"CASE WHEN ({count}) = 0 THEN NULL ELSE ((2 * {cents} + ({count})) // (2 * ({count}))) / 100.0 END"


def _ratio(num, den, places):
    scale = 10**places
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE ((2 * {scale} * ({num}) + ({den})) // (2 * ({den}))) / {float(scale)} END"


# ---- latest versions -------------------------------------------------------

LATEST_CUSTOMERS = _latest("bronze_customer", CUSTOMER, "customer_id", ["load_timestamp"], "LAST")
LATEST_MERCHANTS = _latest("bronze_merchant", MERCHANT, "merchant_id", ["load_timestamp"], "LAST")
LATEST_TRANSACTIONS = _latest("bronze_transaction", TRANSACTION, "transaction_id", ["load_timestamp"], "FIRST")
LATEST_LOG_EVENTS = _latest(
    "bronze_transaction_log", TRANSACTION_LOG, "transaction_id", ["event_time", "load_timestamp"], "FIRST"
)

# ---- customers -------------------------------------------------------------

CLEAN_CUSTOMERS = f"""
SELECT customer_id, CAST(customer_age AS INTEGER) AS customer_age,
  upper(trim(customer_country)) AS customer_country,
  CASE WHEN upper(trim(account_status)) IN ('ACTIVE','SUSPENDED','CLOSED') THEN upper(trim(account_status)) ELSE 'UNKNOWN' END AS account_status,
  CASE WHEN upper(trim(primary_payment_method)) IN ({METHODS}) THEN upper(trim(primary_payment_method))
       WHEN primary_payment_method IS NULL OR trim(primary_payment_method) = '' THEN NULL ELSE 'OTHER' END AS primary_payment_method,
  CAST(risk_score AS INTEGER) AS risk_score, uses_twofactor_auth, account_created_date,
  upper(trim(customer_bank_name)) AS customer_bank_name, load_timestamp
FROM ({LATEST_CUSTOMERS}) l
WHERE customer_id IS NOT NULL AND customer_country IS NOT NULL
  AND customer_age BETWEEN 18 AND 100 AND risk_score BETWEEN 100 AND 850
"""

REJECT_CUSTOMERS = f"""
SELECT * FROM (
SELECT customer_id, customer_age, customer_country, account_status, primary_payment_method, risk_score,
  uses_twofactor_auth, account_created_date, customer_bank_name, load_timestamp,
  CASE WHEN customer_id IS NULL THEN 'ID_NULL'
       WHEN customer_country IS NULL THEN 'COUNTRY_NULL'
       WHEN customer_age IS NULL THEN 'AGE_NOT_NUMERIC'
       WHEN customer_age < 18 OR customer_age > 100 THEN 'AGE_OUT_OF_RANGE'
       WHEN risk_score IS NULL THEN 'RISK_NOT_NUMERIC'
       WHEN risk_score < 100 OR risk_score > 850 THEN 'RISK_OUT_OF_RANGE' END AS reject_reason
FROM ({LATEST_CUSTOMERS}) l) WHERE reject_reason IS NOT NULL
"""

PROFILE_CUSTOMERS = f"""
WITH l AS ({LATEST_CUSTOMERS}),
d AS (SELECT customer_id, count(*) AS n FROM bronze_customer WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT 'customer_bronze_total' AS metric, (SELECT count(*) FROM bronze_customer) AS value
  UNION ALL SELECT 'customer_duplicates', (SELECT coalesce(sum(n), 0) FROM d WHERE n > 1)
  UNION ALL SELECT 'customer_distinct_ids', (SELECT count(*) FROM l)
  UNION ALL SELECT 'id_null', (SELECT count(*) FROM l WHERE customer_id IS NULL)
  UNION ALL SELECT 'age_null', (SELECT count(*) FROM l WHERE customer_age IS NULL)
  UNION ALL SELECT 'age_under_18', (SELECT count(*) FROM l WHERE customer_age < 18)
  UNION ALL SELECT 'age_over_100', (SELECT count(*) FROM l WHERE customer_age > 100)
  UNION ALL SELECT 'country_null', (SELECT count(*) FROM l WHERE customer_country IS NULL)
  UNION ALL SELECT 'risk_null', (SELECT count(*) FROM l WHERE risk_score IS NULL)
  UNION ALL SELECT 'risk_below_100', (SELECT count(*) FROM l WHERE risk_score < 100)
  UNION ALL SELECT 'risk_above_850', (SELECT count(*) FROM l WHERE risk_score > 850)
) ORDER BY metric
"""

# ---- merchants -------------------------------------------------------------

CLEAN_MERCHANTS = f"""
SELECT merchant_id,
  upper(trim(regexp_replace(merchant_name, '[ \\t\\n\\r\\f\\v]+', ' ', 'g'))) AS merchant_name,
  upper(trim(merchant_country)) AS merchant_country,
  CAST(merchant_category_code AS INTEGER) AS merchant_category_code,
  CASE WHEN upper(trim(processing_tier)) IN ('PREMIUM','STANDARD','BASIC') THEN upper(trim(processing_tier)) ELSE 'STANDARD' END AS processing_tier,
  upper(trim(merchant_account_status)) AS merchant_account_status,
  upper(trim(merchant_risk_level)) AS merchant_risk_level,
  upper(trim(merchant_bank_name)) AS merchant_bank_name,
  registration_date, load_timestamp
FROM ({LATEST_MERCHANTS}) l
WHERE merchant_id IS NOT NULL AND merchant_country IS NOT NULL
  AND merchant_category_code BETWEEN 5000 AND 5999
  AND upper(trim(merchant_account_status)) IN ('ACTIVE','SUSPENDED','PENDING')
  AND upper(trim(merchant_risk_level)) IN ('LOW','MEDIUM','HIGH')
"""

REJECT_MERCHANTS = f"""
SELECT * FROM (
SELECT *, CASE WHEN merchant_id IS NULL THEN 'ID_NULL'
  WHEN merchant_country IS NULL THEN 'COUNTRY_NULL'
  WHEN merchant_category_code IS NULL OR merchant_category_code < 5000 OR merchant_category_code > 5999 THEN 'MCC_INVALID'
  WHEN merchant_account_status IS NULL OR upper(trim(merchant_account_status)) NOT IN ('ACTIVE','SUSPENDED','PENDING') THEN 'STATUS_INVALID'
  WHEN merchant_risk_level IS NULL OR upper(trim(merchant_risk_level)) NOT IN ('LOW','MEDIUM','HIGH') THEN 'RISK_INVALID' END AS reject_reason
FROM ({LATEST_MERCHANTS}) l) WHERE reject_reason IS NOT NULL
"""

PROFILE_MERCHANTS = f"""
WITH l AS ({LATEST_MERCHANTS}),
d AS (SELECT merchant_id, count(*) AS n FROM bronze_merchant WHERE merchant_id IS NOT NULL GROUP BY 1)
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT 'merchant_bronze_total' AS metric, (SELECT count(*) FROM bronze_merchant) AS value
  UNION ALL SELECT 'merchant_duplicates', (SELECT coalesce(sum(n), 0) FROM d WHERE n > 1)
  UNION ALL SELECT 'merchant_distinct_ids', (SELECT count(*) FROM l)
  UNION ALL SELECT 'id_null', (SELECT count(*) FROM l WHERE merchant_id IS NULL)
  UNION ALL SELECT 'country_null', (SELECT count(*) FROM l WHERE merchant_country IS NULL)
  UNION ALL SELECT 'mcc_invalid', (SELECT count(*) FROM l WHERE merchant_category_code IS NULL OR merchant_category_code < 5000 OR merchant_category_code > 5999)
  UNION ALL SELECT 'status_invalid', (SELECT count(*) FROM l WHERE upper(trim(merchant_account_status)) NOT IN ('ACTIVE','SUSPENDED','PENDING'))
  UNION ALL SELECT 'risk_invalid', (SELECT count(*) FROM l WHERE upper(trim(merchant_risk_level)) NOT IN ('LOW','MEDIUM','HIGH'))
) ORDER BY metric
"""

# ---- transactions ----------------------------------------------------------

_TAGGED_TRANSACTIONS = f"""
SELECT *, upper(trim(regexp_replace(currency, '[^A-Z]', '', 'g'))) AS cur__,
  upper(trim(transaction_status)) AS st__
FROM ({LATEST_TRANSACTIONS}) l
"""

CLEAN_TRANSACTIONS = f"""
SELECT transaction_id, merchant_id, customer_id, transaction_date, amount_usd, cur__ AS currency,
  CAST(round(CAST(amount_usd AS DECIMAL(18,2)) * fx, 2) AS DECIMAL(18,2)) AS amount_aud,
  fx AS fx_rate,
  CASE WHEN upper(trim(regexp_replace(payment_type, '[^A-Z0-9]+', '_', 'g'))) IN ({METHODS})
       THEN upper(trim(regexp_replace(payment_type, '[^A-Z0-9]+', '_', 'g'))) ELSE 'OTHER' END AS payment_type,
  st__ AS transaction_status, st__ = 'FRAUD_DETECTED' AS is_fraud,
  CASE st__ WHEN 'APPROVED' THEN 'NONE' WHEN 'DECLINED' THEN 'DECLINED' WHEN 'TIMED_OUT' THEN 'TIMEOUT'
            WHEN 'FRAUD_DETECTED' THEN 'FRAUD' WHEN 'ERROR' THEN 'SYSTEM_ERROR' END AS failure_category,
  upper(trim(bank_name)) AS bank_name, load_timestamp
FROM (SELECT *, CAST(CASE cur__ WHEN 'USD' THEN 1.53 WHEN 'EUR' THEN 1.65 WHEN 'GBP' THEN 1.90 WHEN 'JPY' THEN 0.013
                     WHEN 'CAD' THEN 1.12 WHEN 'AUD' THEN 1.00 END AS DECIMAL(4,3)) AS fx
      FROM ({_TAGGED_TRANSACTIONS}) t) t
WHERE transaction_id IS NOT NULL AND merchant_id IS NOT NULL AND customer_id IS NOT NULL
  AND amount_usd IS NOT NULL AND amount_usd > 0 AND cur__ IN ({CURRENCIES}) AND st__ IN ({STATUSES})
"""

REJECT_TRANSACTIONS = f"""
SELECT * EXCLUDE (cur__, st__) FROM (
SELECT *, CASE WHEN transaction_id IS NULL THEN 'TXN_ID_NULL'
  WHEN merchant_id IS NULL THEN 'MERCHANT_ID_NULL'
  WHEN customer_id IS NULL THEN 'CUSTOMER_ID_NULL'
  WHEN amount_usd IS NULL THEN 'AMOUNT_NULL'
  WHEN amount_usd <= 0 THEN 'AMOUNT_INVALID'
  WHEN cur__ NOT IN ({CURRENCIES}) THEN 'CURRENCY_INVALID'
  WHEN st__ NOT IN ({STATUSES}) THEN 'STATUS_INVALID' END AS reject_reason
FROM ({_TAGGED_TRANSACTIONS}) t) WHERE reject_reason IS NOT NULL
"""

UNRESOLVED_TRANSACTIONS = f"""
SELECT * EXCLUDE (cur__, st__) FROM ({_TAGGED_TRANSACTIONS}) t
WHERE transaction_id IS NOT NULL AND merchant_id IS NOT NULL AND customer_id IS NOT NULL
  AND amount_usd IS NOT NULL AND amount_usd > 0
  AND (cur__ IS NULL OR cur__ IN ({CURRENCIES})) AND (st__ IS NULL OR st__ IN ({STATUSES}))
  AND (cur__ IS NULL OR st__ IS NULL)
"""

PROFILE_TRANSACTIONS = f"""
WITH l AS ({_TAGGED_TRANSACTIONS})
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT 'transaction_bronze_total' AS metric, (SELECT count(*) FROM bronze_transaction) AS value
  UNION ALL SELECT 'transaction_duplicates', (SELECT count(*) - count(DISTINCT transaction_id) FROM bronze_transaction)
  UNION ALL SELECT 'transaction_distinct_ids', (SELECT count(*) FROM l)
  UNION ALL SELECT 'txn_id_null', (SELECT count(*) FROM l WHERE transaction_id IS NULL)
  UNION ALL SELECT 'merchant_id_null', (SELECT count(*) FROM l WHERE merchant_id IS NULL)
  UNION ALL SELECT 'customer_id_null', (SELECT count(*) FROM l WHERE customer_id IS NULL)
  UNION ALL SELECT 'amount_null', (SELECT count(*) FROM l WHERE amount_usd IS NULL)
  UNION ALL SELECT 'amount_zero_or_negative', (SELECT count(*) FROM l WHERE amount_usd <= 0)
  UNION ALL SELECT 'currency_invalid', (SELECT count(*) FROM l WHERE cur__ NOT IN ({CURRENCIES}))
  UNION ALL SELECT 'status_invalid', (SELECT count(*) FROM l WHERE st__ NOT IN ({STATUSES}))
  UNION ALL SELECT 'payment_type_null', (SELECT count(*) FROM l WHERE payment_type IS NULL)
) ORDER BY metric
"""

TRANSACTION_VERSION_HISTORY = """
SELECT transaction_id, count(*) AS versions,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_transaction b WHERE b.transaction_id = t.transaction_id)) AS distinct_versions,
  count(DISTINCT upper(trim(transaction_status))) > 1 AS status_changed,
  min(load_timestamp) AS first_load, max(load_timestamp) AS last_load
FROM bronze_transaction t WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
"""

MERCHANT_VERSION_HISTORY = """
SELECT merchant_id, count(*) AS versions,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_merchant b WHERE b.merchant_id = m.merchant_id)) AS distinct_versions,
  count(DISTINCT upper(trim(merchant_account_status))) > 1 AS status_changed,
  count(DISTINCT upper(trim(merchant_risk_level))) > 1 AS risk_changed,
  min(load_timestamp) AS first_load, max(load_timestamp) AS last_load
FROM bronze_merchant m WHERE merchant_id IS NOT NULL
GROUP BY merchant_id HAVING count(*) > 1
"""

CUSTOMER_RISK_DRIFT = f"""
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_timestamp DESC NULLS LAST,
    {_tiebreak(CUSTOMER, {"customer_id", "load_timestamp"})}) AS rk
  FROM (SELECT DISTINCT * FROM bronze_customer WHERE customer_id IS NOT NULL)),
p AS (
  SELECT n.customer_id, o.risk_score AS previous_risk_score, n.risk_score AS new_risk_score, n.load_timestamp AS changed_at
  FROM v n JOIN v o ON n.customer_id = o.customer_id AND n.rk = 1 AND o.rk = 2)
SELECT customer_id, previous_risk_score, new_risk_score,
  CASE WHEN new_risk_score > 700 THEN 'INTO_HIGH_RISK' ELSE 'OUT_OF_HIGH_RISK' END AS direction, changed_at
FROM p WHERE (new_risk_score > 700) <> (previous_risk_score > 700)
"""

FRAUD_TRANSACTIONS = f"SELECT * FROM ({CLEAN_TRANSACTIONS}) c WHERE transaction_status = 'FRAUD_DETECTED'"

FRAUD_SUMMARY = f"""
SELECT is_fraud, failure_category, count(*) AS transaction_count,
  CAST(sum(amount_aud) AS DOUBLE) AS total_amount_aud, CAST(sum(amount_aud) AS DOUBLE) / count(*) AS avg_amount_aud
FROM ({CLEAN_TRANSACTIONS}) c GROUP BY 1, 2
ORDER BY is_fraud DESC, transaction_count DESC, failure_category
"""

# ---- logs ------------------------------------------------------------------

CLEAN_LOGS = f"""
SELECT log_id, transaction_id, event_time,
  CASE WHEN upper(trim(event_type)) IN ('TRANSACTION_START','VALIDATION','PROCESSING','COMPLETION','ERROR','FRAUD_DETECTION')
       THEN upper(trim(event_type)) ELSE 'OTHER' END AS event_type,
  CASE WHEN error_code IS NULL OR trim(error_code) = '' THEN 'NONE' ELSE upper(trim(error_code)) END AS error_code,
  CASE WHEN error_message IS NULL OR trim(error_message) = '' THEN 'NONE' ELSE trim(error_message) END AS error_message,
  upper(trim(system_component)) AS system_component, load_timestamp
FROM (
  SELECT * EXCLUDE (rn__) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY event_time DESC NULLS FIRST,
      load_timestamp DESC NULLS FIRST, {_tiebreak(TRANSACTION_LOG, {"transaction_id", "event_time", "load_timestamp"})}) AS rn__
    FROM bronze_transaction_log
    WHERE log_id IS NOT NULL AND transaction_id IS NOT NULL
      AND transaction_id IN (SELECT transaction_id FROM ({CLEAN_TRANSACTIONS}) c)
  ) WHERE rn__ = 1
) l
"""

PROFILE_LOGS = f"""
WITH l AS ({LATEST_LOG_EVENTS}), c AS ({CLEAN_TRANSACTIONS})
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT 'log_bronze_total' AS metric, (SELECT count(*) FROM bronze_transaction_log) AS value
  UNION ALL SELECT 'log_distinct_txn_ids', (SELECT count(DISTINCT transaction_id) FROM bronze_transaction_log)
  UNION ALL SELECT 'log_deduped_count', (SELECT count(*) FROM l)
  UNION ALL SELECT 'log_id_null', (SELECT count(*) FROM l WHERE log_id IS NULL)
  UNION ALL SELECT 'log_txn_id_null', (SELECT count(*) FROM l WHERE transaction_id IS NULL)
  UNION ALL SELECT 'log_orphaned', (SELECT count(*) FROM l WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.transaction_id = l.transaction_id))
) ORDER BY metric
"""

LOG_COUNT_CHECK = """
SELECT (SELECT count(*) FROM bronze_transaction_log) AS log_rows,
       (SELECT count(DISTINCT transaction_id) FROM bronze_transaction) AS txn_rows
"""

# ---- gold ------------------------------------------------------------------

GOLD_DIM_CUSTOMER = f"""
SELECT customer_id, customer_age, customer_country, primary_payment_method, account_status, risk_score,
  uses_twofactor_auth, account_created_date FROM ({CLEAN_CUSTOMERS}) c
"""

GOLD_DIM_MERCHANT = f"SELECT * EXCLUDE (load_timestamp) FROM ({CLEAN_MERCHANTS}) m"

LOG_ROLLUP = f"""
SELECT transaction_id, count(*) AS total_log_events, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
  max(CASE WHEN error_code IS NOT NULL AND error_code <> 'NONE' THEN 1 ELSE 0 END) AS has_error,
  max(CASE WHEN event_type = 'FRAUD_DETECTION' THEN 1 ELSE 0 END) AS has_fraud_detection,
  max(CASE WHEN error_code IS NOT NULL AND error_code <> 'NONE' THEN error_code END) AS last_error_code,
  max(CASE WHEN error_message <> 'No error message' THEN error_message END) AS last_error_message,
  max(system_component) AS last_system_component
FROM ({CLEAN_LOGS}) l GROUP BY transaction_id
"""

GOLD_FACT_TRANSACTIONS = f"""
SELECT transaction_id, merchant_id, customer_id, transaction_date, CAST(transaction_date AS DATE) AS transaction_date_key,
  payment_type, transaction_status, failure_category, is_fraud, amount_usd, amount_aud, fx_rate, bank_name,
  load_timestamp AS src_load_timestamp
FROM ({CLEAN_TRANSACTIONS}) t
"""

ORPHAN_CUSTOMERS_CHECK = f"""
SELECT 'Orphaned Customers in Fact Table' AS validation_check, count(*) AS orphan_count,
  CASE WHEN count(*) = 0 THEN '✓ PASS' ELSE '✗ FAIL' END AS status
FROM ({GOLD_FACT_TRANSACTIONS}) f WHERE NOT EXISTS (SELECT 1 FROM ({GOLD_DIM_CUSTOMER}) c WHERE c.customer_id = f.customer_id)
"""

ORPHAN_MERCHANTS_CHECK = f"""
SELECT 'Orphaned Merchants in Fact Table' AS validation_check, count(*) AS orphan_count,
  CASE WHEN count(*) = 0 THEN '✓ PASS' ELSE '✗ FAIL' END AS status
FROM ({GOLD_FACT_TRANSACTIONS}) f WHERE NOT EXISTS (SELECT 1 FROM ({GOLD_DIM_MERCHANT}) m WHERE m.merchant_id = f.merchant_id)
"""

GOLD_ROW_COUNTS = f"""
SELECT * FROM (
  SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM ({GOLD_DIM_CUSTOMER})) AS row_count, 'Dimension' AS table_type
  UNION ALL SELECT 'dim_merchant', (SELECT count(*) FROM ({GOLD_DIM_MERCHANT})), 'Dimension'
  UNION ALL SELECT 'dim_transaction_log_agg', (SELECT count(*) FROM ({LOG_ROLLUP})), 'Dimension'
  UNION ALL SELECT 'fact_transactions', (SELECT count(*) FROM ({GOLD_FACT_TRANSACTIONS})), 'Fact'
) ORDER BY table_type, table_name
"""

GOLD_QUALITY_METRICS = f"""
SELECT 'Data Quality Summary' AS check_name, count(*) AS total_transactions,
  count(*) FILTER (WHERE is_fraud) AS fraud_count,
  count(*) FILTER (WHERE transaction_status = 'APPROVED') AS approved_count,
  count(*) FILTER (WHERE failure_category <> 'NONE') AS failed_count,
  CAST(sum(amount_aud) AS DOUBLE) AS total_revenue_aud
FROM ({GOLD_FACT_TRANSACTIONS}) f
"""

BUILD_SUMMARY = f"""
SELECT '=== GOLD LAYER BUILD COMPLETE ===' AS status,
  (SELECT count(*) FROM ({GOLD_DIM_CUSTOMER})) AS customers,
  (SELECT count(*) FROM ({GOLD_DIM_MERCHANT})) AS merchants,
  (SELECT count(*) FROM ({LOG_ROLLUP})) AS log_aggregations,
  (SELECT count(*) FROM ({GOLD_FACT_TRANSACTIONS})) AS transactions,
  (SELECT CAST(sum(amount_aud) AS DOUBLE) FROM ({GOLD_FACT_TRANSACTIONS})) AS total_revenue_aud
"""

TRANSACTIONS_ANALYTICS = f"""
SELECT f.transaction_id, f.transaction_date, f.transaction_date_key,
  c.customer_id, c.customer_country, c.customer_age, c.risk_score AS customer_risk_score, c.uses_twofactor_auth,
  c.account_status AS customer_account_status, c.primary_payment_method AS customer_primary_payment_method,
  m.merchant_id, m.merchant_name, m.merchant_country, m.merchant_category_code, m.merchant_risk_level,
  m.processing_tier, m.merchant_account_status,
  f.payment_type, f.transaction_status, f.failure_category, f.is_fraud, f.amount_usd, f.amount_aud, f.fx_rate, f.bank_name,
  l.total_log_events, l.has_error, l.has_fraud_detection, l.last_error_code, l.last_error_message, l.last_system_component,
  CASE WHEN f.transaction_status = 'APPROVED' THEN 1 ELSE 0 END AS is_approved,
  CASE WHEN f.transaction_status = 'APPROVED' THEN 0 ELSE 1 END AS is_failed,
  CASE WHEN c.customer_country = m.merchant_country THEN 'Domestic' ELSE 'International' END AS transaction_type
FROM ({GOLD_FACT_TRANSACTIONS}) f
LEFT JOIN ({GOLD_DIM_CUSTOMER}) c ON f.customer_id = c.customer_id
LEFT JOIN ({GOLD_DIM_MERCHANT}) m ON f.merchant_id = m.merchant_id
LEFT JOIN ({LOG_ROLLUP}) l ON f.transaction_id = l.transaction_id
"""

ANALYTICS_PREVIEW = f"SELECT * FROM ({TRANSACTIONS_ANALYTICS}) a ORDER BY transaction_id LIMIT 10"


def _status_revenue(source):
    return f"""
SELECT transaction_status, count(*) AS transaction_count,
  {_pct("count(*)", "sum(count(*)) OVER ()")} AS percentage,
  CAST(sum(amount_aud) AS DOUBLE) AS total_amount_aud,
  CASE WHEN transaction_status = 'APPROVED' THEN 'Revenue Gained' ELSE 'Revenue Lost' END AS revenue_impact
FROM ({source}) f GROUP BY transaction_status
ORDER BY transaction_count DESC, transaction_status
"""


STATUS_REVENUE_IMPACT = _status_revenue(GOLD_FACT_TRANSACTIONS)
FLAGSHIP_SUCCESS_RATE = _status_revenue(CLEAN_TRANSACTIONS)

FAILURE_BREAKDOWN = f"""
SELECT failure_category, count(*) AS failure_count,
  {_pct("count(*)", "sum(count(*)) OVER ()")} AS percentage_of_total,
  CAST(sum(amount_aud) AS DOUBLE) AS lost_revenue_aud,
  {_avg("sum(amount_aud)", "count(*)")} AS avg_transaction_aud
FROM ({GOLD_FACT_TRANSACTIONS}) f WHERE failure_category <> 'NONE' GROUP BY failure_category
ORDER BY failure_count DESC, failure_category
"""

DAILY_COUNTRY_VOLUME = f"""
SELECT c.customer_country, CAST(f.transaction_date AS DATE) AS transaction_date, count(*) AS daily_transaction_count,
  {_ratio("count(*)", "86400", 4)} AS avg_tps,
  CAST(sum(f.amount_aud) AS DOUBLE) AS daily_revenue_aud,
  {_avg("sum(f.amount_aud)", "count(*)")} AS avg_transaction_aud,
  count(*) FILTER (WHERE f.transaction_status = 'APPROVED') AS approved_count,
  count(*) FILTER (WHERE f.is_fraud) AS fraud_count
FROM ({GOLD_FACT_TRANSACTIONS}) f JOIN ({GOLD_DIM_CUSTOMER}) c ON f.customer_id = c.customer_id
GROUP BY 1, 2
ORDER BY transaction_date DESC, daily_transaction_count DESC, customer_country ASC NULLS FIRST
LIMIT 100
"""

MERCHANT_COUNTRY_FAILURES = f"""
SELECT m.merchant_country, count(*) AS total_transactions,
  count(*) FILTER (WHERE f.transaction_status = 'APPROVED') AS approved_count,
  count(*) FILTER (WHERE f.transaction_status <> 'APPROVED') AS failed_count,
  {_pct("count(*) FILTER (WHERE f.transaction_status <> 'APPROVED')", "count(*)")} AS failure_rate_pct,
  count(*) FILTER (WHERE f.is_fraud) AS fraud_count,
  {_pct("count(*) FILTER (WHERE f.is_fraud)", "count(*)")} AS fraud_rate_pct,
  CAST(sum(f.amount_aud) AS DOUBLE) AS total_revenue_aud,
  CAST(sum(CASE WHEN f.transaction_status <> 'APPROVED' THEN f.amount_aud ELSE 0 END) AS DOUBLE) AS lost_revenue_aud
FROM ({GOLD_FACT_TRANSACTIONS}) f JOIN ({GOLD_DIM_MERCHANT}) m ON f.merchant_id = m.merchant_id
GROUP BY 1 ORDER BY failure_rate_pct DESC, merchant_country
"""

HIGH_RISK_CUSTOMERS = f"""
SELECT * FROM (
SELECT c.customer_id, c.customer_country, c.customer_age, c.risk_score, c.uses_twofactor_auth,
  count(*) AS total_transactions,
  count(*) FILTER (WHERE f.is_fraud) AS fraud_count,
  count(*) FILTER (WHERE f.transaction_status <> 'APPROVED') AS failed_count,
  CAST(sum(f.amount_aud) AS DOUBLE) AS total_attempted_aud,
  CAST(sum(CASE WHEN f.transaction_status = 'APPROVED' THEN f.amount_aud ELSE 0 END) AS DOUBLE) AS total_approved_aud,
  CAST(sum(CASE WHEN f.is_fraud THEN f.amount_aud ELSE 0 END) AS DOUBLE) AS fraud_amount_aud
FROM ({GOLD_DIM_CUSTOMER}) c JOIN ({GOLD_FACT_TRANSACTIONS}) f ON f.customer_id = c.customer_id
WHERE c.risk_score > 700 OR c.uses_twofactor_auth = false
GROUP BY 1, 2, 3, 4, 5) WHERE fraud_count > 0 OR failed_count > 2
ORDER BY fraud_count DESC, failed_count DESC, customer_id LIMIT 50
"""

PAYMENT_TYPE_PERFORMANCE = f"""
SELECT payment_type, count(*) AS total_transactions,
  count(*) FILTER (WHERE transaction_status = 'APPROVED') AS approved_count,
  {_pct("count(*) FILTER (WHERE transaction_status = 'APPROVED')", "count(*)")} AS success_rate_pct,
  count(*) FILTER (WHERE is_fraud) AS fraud_count,
  CAST(sum(amount_aud) AS DOUBLE) AS total_revenue_aud,
  {_avg("sum(amount_aud)", "count(*)")} AS avg_transaction_aud
FROM ({GOLD_FACT_TRANSACTIONS}) f GROUP BY 1 ORDER BY total_transactions DESC, payment_type
"""

COMPONENT_ERRORS = f"""
SELECT l.last_system_component AS system_component, count(*) AS transaction_count,
  CAST(sum(l.has_error) AS BIGINT) AS error_count, CAST(sum(l.has_fraud_detection) AS BIGINT) AS fraud_detection_count,
  {_pct("sum(l.has_error)", "count(*)")} AS error_rate_pct,
  {_ratio("sum(l.total_log_events)", "count(*)", 2)} AS avg_log_events_per_transaction
FROM ({GOLD_FACT_TRANSACTIONS}) f JOIN ({LOG_ROLLUP}) l ON f.transaction_id = l.transaction_id
GROUP BY 1 ORDER BY error_count DESC, system_component NULLS FIRST
"""

# ---- silver audits -----------------------------------------------------------

DATA_QUALITY_SUMMARY = f"""
WITH n AS (SELECT
  (SELECT count(*) FROM bronze_customer) AS cb, (SELECT count(*) FROM ({CLEAN_CUSTOMERS})) AS cc, (SELECT count(*) FROM ({REJECT_CUSTOMERS})) AS cr,
  (SELECT count(*) FROM bronze_merchant) AS mb, (SELECT count(*) FROM ({CLEAN_MERCHANTS})) AS mc, (SELECT count(*) FROM ({REJECT_MERCHANTS})) AS mr,
  (SELECT count(*) FROM bronze_transaction) AS tb, (SELECT count(*) FROM ({CLEAN_TRANSACTIONS})) AS tc, (SELECT count(*) FROM ({REJECT_TRANSACTIONS})) AS tr,
  (SELECT count(*) FROM bronze_transaction_log) AS lb, (SELECT count(*) FROM ({CLEAN_LOGS})) AS lc)
SELECT table_name, metric, CAST(value AS DOUBLE) AS value FROM (
  SELECT 'CUSTOMERS' AS table_name, 'Bronze Total' AS metric, cb AS value FROM n
  UNION ALL SELECT 'CUSTOMERS', 'Silver Clean', cc FROM n
  UNION ALL SELECT 'CUSTOMERS', 'Silver Rejects', cr FROM n
  UNION ALL SELECT 'CUSTOMERS', 'Clean %', {_pct("cc", "cb")} FROM n
  UNION ALL SELECT 'MERCHANTS', 'Bronze Total', mb FROM n
  UNION ALL SELECT 'MERCHANTS', 'Silver Clean', mc FROM n
  UNION ALL SELECT 'MERCHANTS', 'Silver Rejects', mr FROM n
  UNION ALL SELECT 'MERCHANTS', 'Clean %', {_pct("mc", "mb")} FROM n
  UNION ALL SELECT 'TRANSACTIONS', 'Bronze Total', tb FROM n
  UNION ALL SELECT 'TRANSACTIONS', 'Silver Clean', tc FROM n
  UNION ALL SELECT 'TRANSACTIONS', 'Silver Rejects', tr FROM n
  UNION ALL SELECT 'TRANSACTIONS', 'Clean %', {_pct("tc", "tb")} FROM n
  UNION ALL SELECT 'TRANSACTION_LOGS', 'Bronze Total', lb FROM n
  UNION ALL SELECT 'TRANSACTION_LOGS', 'Silver Clean', lc FROM n
  UNION ALL SELECT 'TRANSACTION_LOGS', 'Orphaned (removed)', lb - lc FROM n
  UNION ALL SELECT 'TRANSACTION_LOGS', 'Clean %', {_pct("lc", "lb")} FROM n
) ORDER BY table_name, metric
"""

SILVER_ROW_COUNTS = f"""
SELECT 'CUSTOMERS' AS entity, (SELECT count(*) FROM ({CLEAN_CUSTOMERS})) AS count
UNION ALL SELECT 'MERCHANTS', (SELECT count(*) FROM ({CLEAN_MERCHANTS}))
UNION ALL SELECT 'TRANSACTIONS', (SELECT count(*) FROM ({CLEAN_TRANSACTIONS}))
UNION ALL SELECT 'LOGS', (SELECT count(*) FROM ({CLEAN_LOGS}))
"""

REFERENTIAL_INTEGRITY = f"""
WITH t AS ({CLEAN_TRANSACTIONS})
SELECT 'Transactions with invalid merchant_id' AS check_type,
  (SELECT count(*) FROM t WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_MERCHANTS}) m WHERE m.merchant_id = t.merchant_id)) AS count
UNION ALL SELECT 'Transactions with invalid customer_id',
  (SELECT count(*) FROM t WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_CUSTOMERS}) c WHERE c.customer_id = t.customer_id))
UNION ALL SELECT 'Logs without matching transaction',
  (SELECT count(*) FROM ({CLEAN_LOGS}) l WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.transaction_id = l.transaction_id))
"""

REJECT_REASON_COUNTS = f"""
SELECT * FROM (
  SELECT 'CUSTOMERS' AS entity, reject_reason, count(*) AS reject_count FROM ({REJECT_CUSTOMERS}) GROUP BY 2
  UNION ALL SELECT 'MERCHANTS', reject_reason, count(*) FROM ({REJECT_MERCHANTS}) GROUP BY 2
  UNION ALL SELECT 'TRANSACTIONS', reject_reason, count(*) FROM ({REJECT_TRANSACTIONS}) GROUP BY 2
) ORDER BY entity, reject_reason
"""

REJECT_TREND = f"""
SELECT * FROM (
  SELECT 'CUSTOMERS' AS entity, CAST(load_timestamp AS DATE) AS load_date, reject_reason, count(*) AS reject_count
  FROM ({REJECT_CUSTOMERS}) GROUP BY 2, 3
  UNION ALL SELECT 'MERCHANTS', CAST(load_timestamp AS DATE), reject_reason, count(*) FROM ({REJECT_MERCHANTS}) GROUP BY 2, 3
  UNION ALL SELECT 'TRANSACTIONS', CAST(load_timestamp AS DATE), reject_reason, count(*) FROM ({REJECT_TRANSACTIONS}) GROUP BY 2, 3
) ORDER BY entity, load_date NULLS FIRST, reject_reason
"""

DAILY_COMPONENT_ERRORS = f"""
SELECT f.transaction_date_key, l.last_system_component AS system_component, count(*) AS transaction_count,
  CAST(sum(l.has_error) AS BIGINT) AS error_count, CAST(sum(l.has_fraud_detection) AS BIGINT) AS fraud_detection_count,
  {_pct("sum(l.has_error)", "count(*)")} AS error_rate_pct
FROM ({GOLD_FACT_TRANSACTIONS}) f JOIN ({LOG_ROLLUP}) l ON f.transaction_id = l.transaction_id
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""

# ---- dashboard (as_of 2026-12-31, 90 days) -------------------------------------


def lookback_sql(as_of: str = "2026-12-31", days: int = 90) -> str:
    return (
        f"SELECT * FROM ({GOLD_FACT_TRANSACTIONS}) f WHERE transaction_date_key "
        f"BETWEEN DATE '{as_of}' - INTERVAL {days} DAY AND DATE '{as_of}'"
    )


LOOKBACK_TRANSACTIONS = lookback_sql()

KPIS = f"""
SELECT {_pct("sum(CASE WHEN transaction_status = 'APPROVED' THEN 1 ELSE 0 END)", "count(*)")} AS success_rate_pct,
  CAST(sum(CASE WHEN transaction_status = 'APPROVED' THEN amount_aud ELSE 0 END) AS DOUBLE) AS approved_revenue_aud,
  CAST(sum(CASE WHEN transaction_status <> 'APPROVED' THEN 1 ELSE 0 END) AS BIGINT) AS failure_count,
  CAST(sum(CASE WHEN transaction_status = 'FRAUD_DETECTED' THEN 1 ELSE 0 END) AS BIGINT) AS fraud_incidents
FROM ({LOOKBACK_TRANSACTIONS}) w
"""

OUTCOME_SPLIT = f"""
SELECT CASE WHEN transaction_status = 'APPROVED' THEN 'APPROVED' ELSE 'FAILED' END AS outcome, count(*) AS txn_count,
  CAST(sum(CASE WHEN transaction_status = 'APPROVED' THEN amount_aud ELSE 0 END) AS DOUBLE) AS revenue_gained_aud,
  CAST(sum(CASE WHEN transaction_status <> 'APPROVED' THEN amount_aud ELSE 0 END) AS DOUBLE) AS revenue_lost_aud
FROM ({LOOKBACK_TRANSACTIONS}) w GROUP BY 1 ORDER BY 1
"""

REVENUE_GAINED_LOST = f"""
WITH s AS ({OUTCOME_SPLIT})
SELECT 'Revenue Gained' AS impact, coalesce(max(revenue_gained_aud) FILTER (WHERE outcome = 'APPROVED'), 0.0) AS amount
FROM s HAVING count(*) > 0
UNION ALL SELECT 'Revenue Lost', coalesce(max(revenue_lost_aud), 0.0) FROM s HAVING count(*) > 0
"""

COUNTRY_FAILURES = f"""
SELECT upper(c.customer_country) AS iso2,
  count(*) FILTER (WHERE w.transaction_status <> 'APPROVED') AS failures,
  count(*) FILTER (WHERE w.transaction_status = 'DECLINED') AS declined,
  count(*) FILTER (WHERE w.transaction_status = 'TIMED_OUT') AS timed_out,
  count(*) FILTER (WHERE w.transaction_status = 'FRAUD_DETECTED') AS fraud_detected,
  count(*) FILTER (WHERE w.transaction_status = 'ERROR') AS error_events
FROM ({LOOKBACK_TRANSACTIONS}) w JOIN ({GOLD_DIM_CUSTOMER}) c ON w.customer_id = c.customer_id
WHERE c.customer_country IS NOT NULL GROUP BY 1
"""

COUNTRY_FAILURE_RANKING = f"""
SELECT upper(trim(iso2)) AS iso2,
  coalesce(CASE upper(trim(iso2)) WHEN 'AU' THEN 'Australia' WHEN 'US' THEN 'United States' WHEN 'UK' THEN 'United Kingdom'
    WHEN 'GB' THEN 'United Kingdom' WHEN 'CA' THEN 'Canada' WHEN 'FR' THEN 'France' WHEN 'DE' THEN 'Germany'
    WHEN 'BR' THEN 'Brazil' WHEN 'IN' THEN 'India' WHEN 'JP' THEN 'Japan' WHEN 'SG' THEN 'Singapore' END, upper(trim(iso2))) AS country_name,
  coalesce(failures, 0) AS failures
FROM ({COUNTRY_FAILURES}) f ORDER BY failures DESC, iso2
"""

CUSTOMER_FRAUD_BANDS = f"""
SELECT customer_id, total_txns, fraud_txns, {_pct("fraud_txns", "total_txns")} AS fraud_share_pct,
  CAST(approved AS DOUBLE) AS approved_amount_aud, CAST(total AS DOUBLE) AS total_amount_aud,
  {_avg("total", "total_txns")} AS avg_amount_aud,
  CASE WHEN fraud_txns >= 5 OR fraud_txns * 100 >= total_txns * 20 THEN 'HIGH'
       WHEN fraud_txns >= 2 OR fraud_txns * 100 >= total_txns * 10 THEN 'MEDIUM' ELSE 'LOW' END AS risk_band
FROM (SELECT customer_id, count(*) AS total_txns,
        count(*) FILTER (WHERE transaction_status = 'FRAUD_DETECTED') AS fraud_txns,
        sum(CASE WHEN transaction_status = 'APPROVED' THEN amount_aud ELSE 0 END) AS approved,
        sum(amount_aud) AS total
      FROM ({LOOKBACK_TRANSACTIONS}) w GROUP BY customer_id) a
WHERE fraud_txns >= 1
"""

TOP_FRAUD_CUSTOMERS = f"""
SELECT * FROM ({CUSTOMER_FRAUD_BANDS}) b
ORDER BY fraud_share_pct DESC, fraud_txns DESC, total_txns DESC, customer_id LIMIT 20
"""

# ---- streaming finals ---------------------------------------------------------

STREAM_DAILY_STATUS_TOTALS = f"""
SELECT CAST(transaction_date AS DATE) AS transaction_date, transaction_status, count(*) AS transaction_count,
  CAST(sum(amount_aud) AS DOUBLE) AS total_amount_aud
FROM ({CLEAN_TRANSACTIONS}) c GROUP BY 1, 2
"""

STREAM_FRAUD_ALERTS = f"""
WITH q AS (
  SELECT * FROM bronze_transaction
  WHERE transaction_id IS NOT NULL AND merchant_id IS NOT NULL AND customer_id IS NOT NULL
    AND amount_usd IS NOT NULL AND amount_usd > 0
    AND upper(trim(regexp_replace(currency, '[^A-Z]', '', 'g'))) IN ({CURRENCIES})
    AND upper(trim(transaction_status)) = 'FRAUD_DETECTED')
SELECT transaction_id,
  arg_min(customer_id, coalesce(load_timestamp, TIMESTAMP '9999-12-31')) AS customer_id,
  arg_min(merchant_id, coalesce(load_timestamp, TIMESTAMP '9999-12-31')) AS merchant_id,
  count(*) AS alert_versions, min(load_timestamp) AS first_load_timestamp
FROM q GROUP BY transaction_id
"""

STREAM_TRANSACTION_EVENT_SUMMARY = """
SELECT transaction_id, count(*) AS event_count, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
  max(CASE WHEN trim(error_code) <> '' AND upper(trim(error_code)) <> 'NONE' THEN 1 ELSE 0 END) AS has_error,
  max(CASE WHEN upper(trim(event_type)) = 'FRAUD_DETECTION' THEN 1 ELSE 0 END) AS has_fraud_detection
FROM (SELECT DISTINCT * FROM bronze_transaction_log WHERE transaction_id IS NOT NULL) d
GROUP BY transaction_id
"""

BRONZE_TRANSACTIONS = "SELECT * FROM bronze_transaction"

STREAM_REJECT_ALERTS = f"""
SELECT reject_reason, count(*) AS reject_count FROM (
SELECT CASE WHEN transaction_id IS NULL THEN 'TXN_ID_NULL'
  WHEN merchant_id IS NULL THEN 'MERCHANT_ID_NULL'
  WHEN customer_id IS NULL THEN 'CUSTOMER_ID_NULL'
  WHEN amount_usd IS NULL THEN 'AMOUNT_NULL'
  WHEN amount_usd <= 0 THEN 'AMOUNT_INVALID'
  WHEN upper(trim(regexp_replace(currency, '[^A-Z]', '', 'g'))) NOT IN ({CURRENCIES}) THEN 'CURRENCY_INVALID'
  WHEN upper(trim(transaction_status)) NOT IN ({STATUSES}) THEN 'STATUS_INVALID' END AS reject_reason
FROM bronze_transaction) WHERE reject_reason IS NOT NULL GROUP BY 1
"""

# ---- history, purchases and fraud ---------------------------------------------


def _as_known(clean_sql, table, instants, condition):
    """clean_sql evaluated once per instant (column at__), over only the rows of table that were known then."""
    inner = clean_sql.replace("PARTITION BY", "PARTITION BY at__,").replace(
        f"FROM {table})", f"FROM (SELECT i.at__, b.* FROM {table} b JOIN ({instants}) i ON {condition}))"
    )
    return inner.replace("SELECT ", "SELECT at__, ", 1)


_CUSTOMER_INSTANTS = "SELECT DISTINCT load_timestamp AS at__ FROM bronze_customer"
_KNOWN = "b.load_timestamp IS NULL OR b.load_timestamp <= i.at__"

# Each load time is an instant at which a customer's state may change.
CUSTOMER_HISTORY = f"""
WITH own AS (SELECT DISTINCT customer_id, load_timestamp AS at__ FROM bronze_customer WHERE customer_id IS NOT NULL),
known AS ({_as_known(CLEAN_CUSTOMERS, "bronze_customer", _CUSTOMER_INSTANTS, _KNOWN)}),
steps AS (
  SELECT own.customer_id, own.at__, CASE WHEN k.customer_id IS NULL THEN NULL ELSE
    struct_pack(a := k.customer_age, b := k.customer_country, c := k.account_status, d := k.primary_payment_method,
      e := k.risk_score, f := k.uses_twofactor_auth, g := k.account_created_date, h := k.customer_bank_name) END AS state
  FROM own LEFT JOIN known k ON k.customer_id = own.customer_id AND k.at__ IS NOT DISTINCT FROM own.at__),
changes AS (
  SELECT *, row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w AS starts
  FROM steps WINDOW w AS (PARTITION BY customer_id ORDER BY at__ NULLS FIRST)),
spans AS (
  SELECT *, lead(at__) OVER (PARTITION BY customer_id ORDER BY at__ NULLS FIRST) AS valid_to FROM changes WHERE starts)
SELECT customer_id, state.a AS customer_age, state.b AS customer_country, state.c AS account_status,
  state.d AS primary_payment_method, state.e AS risk_score, state.f AS uses_twofactor_auth, state.g AS account_created_date,
  state.h AS customer_bank_name, at__ AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM spans WHERE state IS NOT NULL
"""


def _state_at(clean_sql, table, key):
    """clean_sql per fact row, over the versions of that row's key known at its transaction_date."""
    inner = clean_sql.replace(f"PARTITION BY {key}", "PARTITION BY fact_id").replace(
        f"FROM {table})",
        f"FROM (SELECT f.transaction_id AS fact_id, b.* FROM fact f JOIN {table} b ON f.{key} = b.{key}"
        " AND f.transaction_date IS NOT NULL AND (b.load_timestamp IS NULL OR b.load_timestamp <= f.transaction_date)))",
    )
    return inner.replace("SELECT ", "SELECT fact_id, ", 1)


POINT_IN_TIME_FACT = f"""
WITH fact AS MATERIALIZED ({GOLD_FACT_TRANSACTIONS}),
c AS ({_state_at(CLEAN_CUSTOMERS, "bronze_customer", "customer_id")}),
m AS ({_state_at(CLEAN_MERCHANTS, "bronze_merchant", "merchant_id")})
SELECT fact.transaction_id, transaction_date, transaction_status, is_fraud, amount_aud, fact.customer_id,
  c.risk_score AS customer_risk_score, c.account_status AS customer_account_status, c.uses_twofactor_auth,
  fact.merchant_id, m.merchant_risk_level, m.merchant_account_status, m.processing_tier
FROM fact LEFT JOIN c ON c.fact_id = fact.transaction_id LEFT JOIN m ON m.fact_id = fact.transaction_id
"""

_DAYS = "SELECT DISTINCT CAST(transaction_date AS DATE) AS at__ FROM bronze_transaction WHERE transaction_date IS NOT NULL"

DAILY_REVENUE_RESTATEMENT = f"""
WITH known AS ({_as_known(CLEAN_TRANSACTIONS, "bronze_transaction", _DAYS, "b.load_timestamp < i.at__ + INTERVAL 1 DAY")}),
parts AS (
  SELECT at__ AS day, 1 AS early, 0 AS late, coalesce(amount_aud, 0) AS aud
  FROM known WHERE transaction_status = 'APPROVED' AND CAST(transaction_date AS DATE) = at__
  UNION ALL
  SELECT CAST(transaction_date AS DATE), 0, 1, coalesce(amount_aud, 0) FROM ({CLEAN_TRANSACTIONS}) c
  WHERE transaction_status = 'APPROVED' AND transaction_date IS NOT NULL)
SELECT day AS transaction_date, sum(early) AS first_count, sum(late) AS final_count, sum(early * aud) AS first_revenue_aud,
  sum(late * aud) AS final_revenue_aud, sum((late - early) * aud) AS change_aud
FROM parts GROUP BY day
"""

PURCHASE_RETRY_OUTCOMES = f"""
WITH fact AS ({GOLD_FACT_TRANSACTIONS}),
marked AS (
  SELECT *, CASE WHEN lag(transaction_status) OVER w <> 'APPROVED'
    AND transaction_date - lag(transaction_date) OVER w <= INTERVAL 24 HOURS THEN 0 ELSE 1 END AS starts
  FROM fact WHERE transaction_date IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id, merchant_id ORDER BY transaction_date, transaction_id)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY customer_id, merchant_id ORDER BY transaction_date, transaction_id) AS purchase FROM marked),
listed AS (
  SELECT customer_id, merchant_id, list(struct_pack(id := transaction_id, status := transaction_status, aud := amount_aud)
    ORDER BY transaction_date, transaction_id) AS tries
  FROM numbered GROUP BY customer_id, merchant_id, purchase
  UNION ALL
  SELECT customer_id, merchant_id, [struct_pack(id := transaction_id, status := transaction_status, aud := amount_aud)]
  FROM fact WHERE transaction_date IS NULL)
SELECT tries[1].id AS first_transaction_id, tries[-1].id AS last_transaction_id, customer_id, merchant_id, len(tries) AS attempts,
  CASE WHEN tries[1].status = 'APPROVED' THEN 'APPROVED' WHEN tries[-1].status = 'APPROVED' THEN 'RECOVERED' ELSE 'LOST' END AS outcome,
  tries[-1].aud AS amount_aud
FROM listed
"""

ISSUER_FRAUD_CHECK = f"""
WITH joined AS (
  SELECT f.is_fraud, f.amount_aud, trim(regexp_replace(c.customer_bank_name, '\\s+', ' ', 'g')) AS issuer,
    trim(regexp_replace(f.bank_name, '\\s+', ' ', 'g')) AS bank
  FROM ({GOLD_FACT_TRANSACTIONS}) f JOIN ({CLEAN_CUSTOMERS}) c USING (customer_id))
SELECT issuer, bank = issuer AS same_bank, count(*) AS transaction_count, count(*) FILTER (is_fraud) AS fraud_count,
  {_pct("count(*) FILTER (is_fraud)", "count(*)")} AS fraud_rate_pct, coalesce(sum(amount_aud) FILTER (is_fraud), 0) AS fraud_amount_aud
FROM joined GROUP BY 1, 2
"""

FRAUD_RINGS = f"""
WITH RECURSIVE frauds AS MATERIALIZED (
  SELECT customer_id, merchant_id, transaction_date_key AS day, amount_aud FROM ({GOLD_FACT_TRANSACTIONS}) f
  WHERE is_fraud AND transaction_date_key IS NOT NULL),
links AS MATERIALIZED (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM frauds a JOIN frauds b USING (merchant_id, day)
  WHERE a.customer_id <> b.customer_id),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
rings AS (SELECT a AS customer_id, min(b) AS ring_id, count(*) AS ring_size FROM reach GROUP BY a),
own AS (SELECT customer_id, count(*) AS fraud_count, coalesce(sum(amount_aud), 0) AS aud FROM frauds GROUP BY 1)
SELECT customer_id, ring_id, ring_size, fraud_count, sum(aud) OVER (PARTITION BY ring_id) AS ring_fraud_aud
FROM rings JOIN own USING (customer_id)
"""

CUSTOMER_ERASURE = f"""
WITH closed AS (SELECT customer_id FROM ({CLEAN_CUSTOMERS}) c WHERE account_status = 'CLOSED')
SELECT * FROM ({GOLD_FACT_TRANSACTIONS}) f WHERE transaction_id NOT IN (
  SELECT transaction_id FROM bronze_transaction WHERE transaction_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM closed))
"""
