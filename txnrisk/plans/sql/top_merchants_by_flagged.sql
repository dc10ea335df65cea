SELECT merchant, count(*) AS fraud_count FROM silver WHERE fraud_flag GROUP BY 1
ORDER BY fraud_count DESC, merchant ASC NULLS LAST LIMIT 10
