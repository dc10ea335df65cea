SELECT cutoff, true_positives, false_positives, false_negatives,
       CASE WHEN true_positives IS NULL OR (true_positives + false_positives) = 0 THEN NULL ELSE CAST(sign(true_positives) * ((20000 * abs(CAST(true_positives AS HUGEINT)) + (true_positives + false_positives)) // (2 * (true_positives + false_positives))) AS DOUBLE) / 100 END AS precision_pct,
       CASE WHEN true_positives IS NULL OR (true_positives + false_negatives) = 0 THEN NULL ELSE CAST(sign(true_positives) * ((20000 * abs(CAST(true_positives AS HUGEINT)) + (true_positives + false_negatives)) // (2 * (true_positives + false_negatives))) AS DOUBLE) / 100 END AS recall_pct
FROM (
SELECT c.cutoff,
       count(s.is_fraud) FILTER (WHERE s.risk_score_computed >= c.cutoff AND s.is_fraud = 1) AS true_positives,
       count(s.is_fraud) FILTER (WHERE s.risk_score_computed >= c.cutoff AND s.is_fraud = 0) AS false_positives,
       count(s.is_fraud) FILTER (WHERE s.risk_score_computed < c.cutoff AND s.is_fraud = 1) AS false_negatives
FROM (SELECT unnest([0, 20, 25, 30, 45, 50, 55, 70, 75, 80, 100]) AS cutoff) c
LEFT JOIN silver s ON TRUE
GROUP BY c.cutoff
)
ORDER BY cutoff
