SELECT *, CASE WHEN true_positives IS NULL OR (true_positives + false_positives) = 0 THEN NULL ELSE CAST(sign(true_positives) * ((20000 * abs(CAST(true_positives AS HUGEINT)) + (true_positives + false_positives)) // (2 * (true_positives + false_positives))) AS DOUBLE) / 100 END AS precision_pct,
       CASE WHEN true_positives IS NULL OR (true_positives + false_negatives) = 0 THEN NULL ELSE CAST(sign(true_positives) * ((20000 * abs(CAST(true_positives AS HUGEINT)) + (true_positives + false_negatives)) // (2 * (true_positives + false_negatives))) AS DOUBLE) / 100 END AS recall_pct
FROM (
SELECT count(*) FILTER (WHERE fraud_flag AND is_fraud = 1) AS true_positives,
       count(*) FILTER (WHERE fraud_flag AND is_fraud = 0) AS false_positives,
       count(*) FILTER (WHERE NOT fraud_flag AND is_fraud = 1) AS false_negatives,
       count(*) FILTER (WHERE NOT fraud_flag AND is_fraud = 0) AS true_negatives
FROM silver_holdout
)
