SELECT CASE WHEN count(*) FILTER (WHERE fraud_flag) IS NULL OR count(*) = 0 THEN NULL ELSE CAST(sign(count(*) FILTER (WHERE fraud_flag)) * ((20000 * abs(CAST(count(*) FILTER (WHERE fraud_flag) AS HUGEINT)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 END AS my_detection_flag_rate_pct
FROM silver
