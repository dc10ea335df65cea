SELECT * FROM (
SELECT merchant AS merchant, count(*) AS total_transactions, CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
       CASE WHEN sum(is_fraud) IS NULL OR count(*) = 0 THEN NULL ELSE CAST(sign(sum(is_fraud)) * ((20000 * abs(CAST(sum(is_fraud) AS HUGEINT)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct
FROM canonical
GROUP BY 1
) WHERE total_transactions >= 30
ORDER BY fraud_rate_pct DESC NULLS LAST, merchant ASC NULLS LAST LIMIT 10
