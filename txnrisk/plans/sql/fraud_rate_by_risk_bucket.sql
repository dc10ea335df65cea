SELECT CASE WHEN risk_score < 25 THEN 'Low (0-24)' WHEN risk_score < 50 THEN 'Medium (25-49)' WHEN risk_score < 75 THEN 'High (50-74)' ELSE 'Very High (75-100)' END AS risk_bucket, count(*) AS total_transactions, CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
       CASE WHEN sum(is_fraud) IS NULL OR count(*) = 0 THEN NULL ELSE CAST(sign(sum(is_fraud)) * ((20000 * abs(CAST(sum(is_fraud) AS HUGEINT)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct
FROM silver
WHERE risk_score IS NOT NULL
GROUP BY 1
ORDER BY risk_bucket
