SELECT * FROM (
SELECT * FROM (SELECT 'category' AS column_name, category AS value, CAST(sum(CAST(amt AS DECIMAL(38, 6))) AS DOUBLE) / count(amt) AS avg_amount FROM canonical WHERE category IS NOT NULL GROUP BY 2
ORDER BY avg_amount DESC NULLS LAST, value LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'merchant' AS column_name, merchant AS value, CAST(sum(CAST(amt AS DECIMAL(38, 6))) AS DOUBLE) / count(amt) AS avg_amount FROM canonical WHERE merchant IS NOT NULL GROUP BY 2 HAVING count(*) >= 100
ORDER BY avg_amount DESC NULLS LAST, value LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'state' AS column_name, state AS value, CAST(sum(CAST(amt AS DECIMAL(38, 6))) AS DOUBLE) / count(amt) AS avg_amount FROM canonical WHERE state IS NOT NULL GROUP BY 2
ORDER BY avg_amount DESC NULLS LAST, value LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'job' AS column_name, job AS value, CAST(sum(CAST(amt AS DECIMAL(38, 6))) AS DOUBLE) / count(amt) AS avg_amount FROM canonical WHERE job IS NOT NULL GROUP BY 2
ORDER BY avg_amount DESC NULLS LAST, value LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'gender' AS column_name, gender AS value, CAST(sum(CAST(amt AS DECIMAL(38, 6))) AS DOUBLE) / count(amt) AS avg_amount FROM canonical WHERE gender IS NOT NULL GROUP BY 2
ORDER BY avg_amount DESC NULLS LAST, value LIMIT 2)
)
ORDER BY column_name, avg_amount DESC NULLS LAST, value
