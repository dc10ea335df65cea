SELECT row_index,
  CASE WHEN known THEN count(*) OVER last_hour END AS txns_last_hour,
  CASE WHEN known THEN round(sum(amount) OVER last_hour, 2)::DOUBLE END AS amount_last_hour,
  CASE WHEN known THEN (sum(amount) OVER month_before)::DOUBLE / nullif(count(amount) OVER month_before, 0) END AS usual_amount
FROM (
  SELECT row_index, cc_num, unix_time, cc_num IS NOT NULL AND unix_time IS NOT NULL AS known, CASE WHEN isfinite(amt) THEN amt::DECIMAL(30, 6) END AS amount
  FROM txn_history)
WINDOW
  last_hour AS (PARTITION BY known, cc_num ORDER BY unix_time RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW),
  month_before AS (PARTITION BY known, cc_num ORDER BY unix_time RANGE BETWEEN 2591999 PRECEDING AND 3600 PRECEDING)
