SELECT merchant, count(transaction_id) AS transaction_count FROM silver GROUP BY 1
ORDER BY transaction_count DESC, merchant ASC NULLS LAST LIMIT 10
