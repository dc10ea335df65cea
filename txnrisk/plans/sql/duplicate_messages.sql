WITH versions AS (
    SELECT transaction_id, event_timestamp, cc_num, merchant, category, amt, customer_first_name, customer_last_name, gender, street, city, state, zip, lat, "long", city_pop, job, dob, merch_lat, merch_long, is_fraud, count(*) AS n FROM topic_parsed GROUP BY ALL
)
SELECT transaction_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM versions
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING sum(n) > 1
ORDER BY copies DESC, transaction_id
