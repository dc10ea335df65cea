SELECT * FROM (
SELECT 'high_amount_flag' AS signal, high_amount_flag AS flag_value, count(*) AS txn_count, CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
       CASE WHEN sum(is_fraud) IS NULL OR count(*) = 0 THEN NULL ELSE CAST(sign(sum(is_fraud)) * ((20000 * abs(CAST(sum(is_fraud) AS HUGEINT)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct
FROM silver GROUP BY 1, 2
UNION ALL
SELECT 'high_velocity_flag' AS signal, high_velocity_flag AS flag_value, count(*) AS txn_count, CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
       CASE WHEN sum(is_fraud) IS NULL OR count(*) = 0 THEN NULL ELSE CAST(sign(sum(is_fraud)) * ((20000 * abs(CAST(sum(is_fraud) AS HUGEINT)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct
FROM silver GROUP BY 1, 2
UNION ALL
SELECT 'high_risk_merchant_flag' AS signal, high_risk_merchant_flag AS flag_value, count(*) AS txn_count, CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
       CASE WHEN sum(is_fraud) IS NULL OR count(*) = 0 THEN NULL ELSE CAST(sign(sum(is_fraud)) * ((20000 * abs(CAST(sum(is_fraud) AS HUGEINT)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct
FROM silver GROUP BY 1, 2
UNION ALL
SELECT 'blacklisted_merchant_flag' AS signal, blacklisted_merchant_flag AS flag_value, count(*) AS txn_count, CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
       CASE WHEN sum(is_fraud) IS NULL OR count(*) = 0 THEN NULL ELSE CAST(sign(sum(is_fraud)) * ((20000 * abs(CAST(sum(is_fraud) AS HUGEINT)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct
FROM silver GROUP BY 1, 2
)
ORDER BY signal, flag_value
