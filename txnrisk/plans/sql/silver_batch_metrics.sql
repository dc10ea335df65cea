SELECT batch_id, count(*) AS rows_written, count(*) FILTER (WHERE fraud_flag) AS rows_flagged
FROM silver_topic
GROUP BY batch_id
ORDER BY batch_id
