SELECT count(*) AS high_risk_count,
       CAST(coalesce(sum(CAST(amt AS DECIMAL(38, 6))), 0) AS DOUBLE) AS total_exposure_amount,
       count(*) > 0 AS send_alert
FROM topic_parsed
WHERE transaction_id IS NOT NULL AND is_fraud = 1
