WITH dc AS (SELECT DISTINCT cc_num_hash AS customer_id, customer_first_name, customer_last_name, gender, state, city, zip, job, age_group
FROM silver WHERE cc_num_hash IS NOT NULL), dm AS (SELECT merchant AS merchant_id, category AS merchant_category, risk_score, is_blacklisted, compliance_status
FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant ORDER BY event_timestamp DESC NULLS LAST, transaction_id DESC NULLS LAST,
           category DESC NULLS LAST, risk_score DESC NULLS LAST, is_blacklisted DESC NULLS LAST, compliance_status DESC NULLS LAST) AS rn
    FROM silver WHERE merchant IS NOT NULL
) WHERE rn = 1), dt AS (SELECT event_timestamp, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(ts) AS INTEGER) AS day_of_week, coalesce(dayofweek(ts) IN (0, 6), false) AS is_weekend,
       CASE WHEN hour(ts) BETWEEN 6 AND 21 THEN 'Day' ELSE 'Night' END AS time_period
FROM (SELECT DISTINCT event_timestamp, (CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S') END) AS ts FROM silver WHERE event_timestamp IS NOT NULL)), ft AS (SELECT transaction_id, event_timestamp, cc_num_hash AS customer_id, merchant AS merchant_id, amt, is_fraud, fraud_flag,
       risk_score_computed, high_amount_flag, high_velocity_flag, high_risk_merchant_flag, blacklisted_merchant_flag
FROM silver WHERE transaction_id IS NOT NULL),
checks AS (
SELECT 'not_null_dim_customers_customer_id' AS check_name, CAST((SELECT count(*) FROM dc WHERE customer_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'unique_dim_customers_customer_id' AS check_name, CAST((SELECT count(*) FROM (SELECT customer_id FROM dc WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'not_null_dim_merchants_merchant_id' AS check_name, CAST((SELECT count(*) FROM dm WHERE merchant_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'not_null_dim_time_event_timestamp' AS check_name, CAST((SELECT count(*) FROM dt WHERE event_timestamp IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'not_null_fact_transactions_transaction_id' AS check_name, CAST((SELECT count(*) FROM ft WHERE transaction_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'not_null_fact_transactions_customer_id' AS check_name, CAST((SELECT count(*) FROM ft WHERE customer_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'not_null_fact_transactions_merchant_id' AS check_name, CAST((SELECT count(*) FROM ft WHERE merchant_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'relationships_fact_transactions_customer_id' AS check_name, CAST((SELECT count(*) FROM ft WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dc WHERE customer_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'relationships_fact_transactions_merchant_id' AS check_name, CAST((SELECT count(*) FROM ft WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM dm WHERE merchant_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'assert_no_negative_amounts' AS check_name, CAST((SELECT count(*) FROM ft WHERE amt < 0) AS BIGINT) AS failures
)
SELECT check_name, failures, failures > 0 AS should_warn, failures > 0 AS should_error FROM checks
