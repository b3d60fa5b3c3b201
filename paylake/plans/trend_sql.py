"""DuckDB statements for monitors, trends and the change feed, over the raw tables."""

from __future__ import annotations

from paylake.plans.answer_sql import CLEAN_CUSTOMERS, CLEAN_LOGS, CLEAN_MERCHANTS, CLEAN_TRANSACTIONS, GOLD_FACT_TRANSACTIONS, LATEST_TRANSACTIONS

UNLOGGED_TRANSACTIONS = """
WITH dates AS (
  SELECT DISTINCT transaction_id, transaction_date FROM bronze_transaction WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
), events AS (SELECT DISTINCT * FROM bronze_transaction_log WHERE transaction_id IS NOT NULL)
SELECT transaction_id, min(transaction_date) AS first_transaction_date,
  coalesce((SELECT count(*) FROM events e WHERE e.transaction_id = d.transaction_id), 0) AS event_count
FROM dates d
WHERE transaction_id NOT IN (
  SELECT d.transaction_id FROM dates d JOIN events e USING (transaction_id)
  WHERE e.event_time BETWEEN d.transaction_date AND d.transaction_date + INTERVAL 5 MINUTE
)
GROUP BY transaction_id
"""

BANK_OUTAGES = f"""
WITH attempts AS (
  SELECT *, transaction_status IN ('DECLINED', 'TIMED_OUT', 'ERROR') AS failed FROM ({CLEAN_TRANSACTIONS}) t
  WHERE bank_name IS NOT NULL AND transaction_date IS NOT NULL AND transaction_status <> 'FRAUD_DETECTED'
), marked AS (
  SELECT *, failed AND coalesce(lag(failed) OVER w AND transaction_date <= lag(transaction_date) OVER w + INTERVAL 60 MINUTE, false) AS goes_on
  FROM attempts WINDOW w AS (PARTITION BY bank_name ORDER BY transaction_date, transaction_id)
), numbered AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY bank_name ORDER BY transaction_date, transaction_id) AS run FROM marked
)
SELECT arg_min(transaction_id, (transaction_date, transaction_id)) AS first_transaction_id, bank_name, min(transaction_date) AS started_at,
  max(transaction_date) AS ended_at, count(*) AS failed_attempts, sum(coalesce(amount_aud, 0)) AS lost_aud
FROM numbered WHERE failed GROUP BY bank_name, run HAVING count(*) >= 3
"""

CHANGE_FEED = f"""
WITH early_transaction AS (SELECT * FROM bronze_transaction WHERE load_timestamp < TIMESTAMP '2026-12-01'),
older AS ({GOLD_FACT_TRANSACTIONS.replace("bronze_transaction", "early_transaction")}), newer AS ({GOLD_FACT_TRANSACTIONS}),
gone AS (SELECT * FROM older EXCEPT SELECT * FROM newer), come AS (SELECT * FROM newer EXCEPT SELECT * FROM older)
SELECT CASE WHEN transaction_id IN (SELECT transaction_id FROM newer) THEN 'UPDATE_BEFORE' ELSE 'DELETE' END AS change_type, * FROM gone
UNION ALL
SELECT CASE WHEN transaction_id IN (SELECT transaction_id FROM older) THEN 'UPDATE_AFTER' ELSE 'INSERT' END, * FROM come
"""

REVENUE_CUBE = f"""
SELECT customer_country, payment_type, transaction_status, grouping(customer_country) = 1 AS all_countries, grouping(payment_type) = 1 AS all_payment_types,
  grouping(transaction_status) = 1 AS all_statuses, count(*) AS transaction_count, sum(coalesce(amount_aud, 0)) AS amount_aud
FROM ({GOLD_FACT_TRANSACTIONS}) f LEFT JOIN ({CLEAN_CUSTOMERS}) c USING (customer_id)
GROUP BY CUBE (customer_country, payment_type, transaction_status)
HAVING count(*) > 0
"""

CUSTOMER_RETENTION = f"""
WITH weeks AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('week', transaction_date_key) AS DATE) AS week FROM ({GOLD_FACT_TRANSACTIONS}) f
  WHERE transaction_status = 'APPROVED' AND transaction_date_key IS NOT NULL AND customer_id IS NOT NULL
), first_weeks AS (SELECT customer_id, min(week) AS cohort_week FROM weeks GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM first_weeks GROUP BY cohort_week)
SELECT cohort_week, week AS active_week, cohort_size, count(*) AS active_customers,
  CAST((20000 * count(*) + cohort_size) // (2 * cohort_size) AS DOUBLE) / 100 AS retention_pct
FROM weeks JOIN first_weeks USING (customer_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""

SAME_MERCHANT_CANDIDATES = f"""
WITH named AS (
  SELECT merchant_id, merchant_name, list_distinct(list_transform(range(1, length(merchant_name) - 1), lambda i: substr(merchant_name, i, 3))) AS triples
  FROM ({CLEAN_MERCHANTS}) m WHERE length(merchant_name) >= 3
), compared AS (
  SELECT a.merchant_id, b.merchant_id AS other_merchant_id, a.merchant_name, b.merchant_name AS other_merchant_name,
    len(list_intersect(a.triples, b.triples)) AS shared, len(a.triples) + len(b.triples) AS both_sizes
  FROM named a JOIN named b ON a.merchant_id < b.merchant_id
)
SELECT merchant_id, other_merchant_id, merchant_name, other_merchant_name, shared / (both_sizes - shared) AS similarity
FROM compared WHERE 10 * shared >= 8 * (both_sizes - shared)
"""

TRANSACTION_VELOCITY = f"""
WITH f AS (SELECT * FROM ({GOLD_FACT_TRANSACTIONS}) g)
SELECT t.transaction_id, t.customer_id,
  count(*) FILTER (WHERE p.transaction_date >= t.transaction_date - INTERVAL 24 HOUR) AS attempts_24h,
  count(*) FILTER (WHERE p.transaction_date >= t.transaction_date - INTERVAL 24 HOUR AND p.transaction_status <> 'APPROVED') AS failures_24h,
  CAST(coalesce(sum(p.amount_aud) FILTER (WHERE p.transaction_date >= t.transaction_date - INTERVAL 7 DAY), 0) AS DECIMAL(28, 2)) AS amount_aud_7d,
  count(DISTINCT p.merchant_id) FILTER (WHERE p.transaction_date >= t.transaction_date - INTERVAL 7 DAY) AS merchants_7d,
  max(p.transaction_date) AS previous_transaction_date
FROM f t LEFT JOIN f p ON p.customer_id = t.customer_id AND p.transaction_date < t.transaction_date
GROUP BY t.transaction_id, t.customer_id
"""

STATUS_LOG_CONFLICTS = f"""
SELECT * FROM (
  SELECT t.transaction_id, t.transaction_status,
    CASE WHEN event_type = 'COMPLETION' THEN 'APPROVED' WHEN event_type = 'FRAUD_DETECTION' THEN 'FRAUD_DETECTED'
      WHEN event_type = 'ERROR' AND error_code = 'DO_NOT_HONOR' THEN 'DECLINED' WHEN event_type = 'ERROR' AND error_code = 'TIMEOUT' THEN 'TIMED_OUT'
      WHEN event_type = 'ERROR' AND error_code = 'SYSTEM_ERROR' THEN 'ERROR' END AS logged_status,
    event_time, system_component, amount_aud
  FROM ({CLEAN_TRANSACTIONS}) t JOIN ({CLEAN_LOGS}) l USING (transaction_id)
) c WHERE logged_status <> transaction_status
"""

# The clean rows of the newest versions with capital currencies, without those that were clean as they came.
RECOVERED_TRANSACTIONS = f"""
WITH newest AS ({LATEST_TRANSACTIONS}), was_clean AS (SELECT transaction_id FROM ({CLEAN_TRANSACTIONS}) c),
bronze_transaction AS (
  SELECT * REPLACE (translate(currency, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency) FROM newest
)
SELECT * FROM ({CLEAN_TRANSACTIONS}) r WHERE transaction_id NOT IN (SELECT transaction_id FROM was_clean)
"""
