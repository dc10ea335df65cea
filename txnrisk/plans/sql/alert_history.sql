WITH slots AS (
  SELECT CAST(floor(epoch("timestamp") / 3600) AS BIGINT) AS batch_id, count(*) FILTER (transaction_id IS NOT NULL AND is_fraud = 1) AS frauds,
    coalesce(sum(amt::DECIMAL(30, 6)) FILTER (transaction_id IS NOT NULL AND is_fraud = 1), 0) AS exposure
  FROM topic_parsed GROUP BY 1),
totals AS (
  SELECT 'stream' AS source, batch_id, (sum(frauds) OVER (ORDER BY batch_id))::BIGINT AS high_risk_count,
    (sum(exposure) OVER (ORDER BY batch_id))::DOUBLE AS total_exposure_amount
  FROM slots
  UNION ALL
  SELECT 'batch', NULL, count(*), coalesce(sum(amt::DECIMAL(30, 6)), 0)::DOUBLE FROM canonical WHERE transaction_id IS NOT NULL AND is_fraud = 1)
SELECT * FROM totals WHERE high_risk_count > 0
