SELECT age_group AS age_group, count(*) AS txn_count, CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
       CASE WHEN sum(is_fraud) IS NULL OR count(*) = 0 THEN NULL ELSE CAST(sign(sum(is_fraud)) * ((20000 * abs(CAST(sum(is_fraud) AS HUGEINT)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct
FROM silver
GROUP BY 1
ORDER BY fraud_rate_pct DESC NULLS LAST, age_group ASC NULLS LAST
