SELECT customer_first_name || ' ' || customer_last_name AS customer_full_name,
       CAST(sum(CAST(amt AS DECIMAL(38, 6))) AS DOUBLE) AS total_spend
FROM canonical GROUP BY 1
ORDER BY total_spend DESC NULLS LAST, customer_full_name ASC NULLS LAST LIMIT 10
