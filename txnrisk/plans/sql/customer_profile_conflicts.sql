WITH dc AS (SELECT DISTINCT cc_num_hash AS customer_id, customer_first_name, customer_last_name, gender, state, city, zip, job, age_group
FROM silver WHERE cc_num_hash IS NOT NULL)
SELECT customer_id, count(*) AS profile_count FROM dc GROUP BY 1 HAVING count(*) > 1
