SELECT is_fraud, count(*) AS txn_count,
       CAST(round(avg(CAST(amt AS DECIMAL(38, 6))), 2) AS DOUBLE) AS avg_amount,
       CAST(round(median(CAST(amt AS DECIMAL(38, 6))), 2) AS DOUBLE) AS median_amount,
       CAST(round(max(CAST(amt AS DECIMAL(38, 6))), 2) AS DOUBLE) AS max_amount
FROM canonical
GROUP BY is_fraud
ORDER BY is_fraud NULLS LAST
