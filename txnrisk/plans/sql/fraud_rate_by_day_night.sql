SELECT CASE WHEN hour((CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S') END)) BETWEEN 6 AND 21 THEN 'Day (6am-10pm)' ELSE 'Night (10pm-6am)' END AS time_period, count(*) AS total_transactions, CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
       CASE WHEN sum(is_fraud) IS NULL OR count(*) = 0 THEN NULL ELSE CAST(sign(sum(is_fraud)) * ((20000 * abs(CAST(sum(is_fraud) AS HUGEINT)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct
FROM canonical
GROUP BY 1
ORDER BY fraud_rate_pct DESC NULLS LAST, time_period ASC NULLS LAST
