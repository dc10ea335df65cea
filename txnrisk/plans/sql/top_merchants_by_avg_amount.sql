SELECT merchant, CAST(sum(CAST(amt AS DECIMAL(38, 6))) AS DOUBLE) / count(amt) AS avg_transaction_amount,
       count(transaction_id) AS total_transactions
FROM canonical GROUP BY 1
ORDER BY avg_transaction_amount DESC NULLS LAST, merchant ASC NULLS LAST LIMIT 10
