SELECT count(*) FILTER (WHERE fraud_flag AND is_fraud = 1) AS true_positives,
       count(*) FILTER (WHERE fraud_flag AND is_fraud = 0) AS false_positives,
       count(*) FILTER (WHERE NOT fraud_flag AND is_fraud = 1) AS false_negatives,
       count(*) FILTER (WHERE NOT fraud_flag AND is_fraud = 0) AS true_negatives
FROM silver
