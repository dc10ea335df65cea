SELECT is_fraud, count(*) / sum(count(*)) OVER () AS share FROM canonical WHERE is_fraud IS NOT NULL GROUP BY 1
ORDER BY is_fraud
