SELECT * FROM (
SELECT * FROM (SELECT 'category' AS column_name, category AS value, count(*) AS row_count FROM canonical WHERE category IS NOT NULL GROUP BY 2
ORDER BY row_count DESC, value LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'state' AS column_name, state AS value, count(*) AS row_count FROM canonical WHERE state IS NOT NULL GROUP BY 2
ORDER BY row_count DESC, value LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'job' AS column_name, job AS value, count(*) AS row_count FROM canonical WHERE job IS NOT NULL GROUP BY 2
ORDER BY row_count DESC, value LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'gender' AS column_name, gender AS value, count(*) AS row_count FROM canonical WHERE gender IS NOT NULL GROUP BY 2
ORDER BY row_count DESC, value LIMIT 2)
)
ORDER BY column_name, row_count DESC, value
