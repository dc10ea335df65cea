SELECT event_date, txn_count, flagged_count, labelled_fraud_count, true_positives, false_positives, false_negatives,
       CASE WHEN true_positives + false_positives = 0 THEN NULL
            ELSE CAST((20000 * CAST(true_positives AS HUGEINT) + (true_positives + false_positives))
                      // (2 * (true_positives + false_positives)) AS DOUBLE) / 100 END AS precision_pct,
       CASE WHEN true_positives + false_negatives = 0 THEN NULL
            ELSE CAST((20000 * CAST(true_positives AS HUGEINT) + (true_positives + false_negatives))
                      // (2 * (true_positives + false_negatives)) AS DOUBLE) / 100 END AS recall_pct
FROM (
    SELECT CAST(CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE) AS event_date,
           count(*) AS txn_count,
           count(*) FILTER (WHERE fraud_flag) AS flagged_count,
           count(*) FILTER (WHERE is_fraud = 1) AS labelled_fraud_count,
           count(*) FILTER (WHERE fraud_flag AND is_fraud = 1) AS true_positives,
           count(*) FILTER (WHERE fraud_flag AND is_fraud = 0) AS false_positives,
           count(*) FILTER (WHERE NOT fraud_flag AND is_fraud = 1) AS false_negatives
    FROM silver
    GROUP BY 1
)
ORDER BY event_date NULLS LAST
