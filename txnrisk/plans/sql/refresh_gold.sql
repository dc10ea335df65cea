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
FROM silver WHERE transaction_id IS NOT NULL)
SELECT 'stg_transactions' AS table_name, (SELECT count(*) FROM silver) AS row_count
UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM dc)
UNION ALL SELECT 'dim_merchants', (SELECT count(*) FROM dm)
UNION ALL SELECT 'dim_time', (SELECT count(*) FROM dt)
UNION ALL SELECT 'fact_transactions', (SELECT count(*) FROM ft)
