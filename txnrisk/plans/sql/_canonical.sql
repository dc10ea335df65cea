SELECT trans_num AS transaction_id, trans_date_trans_time AS event_timestamp, cc_num, merchant, category,
       CASE WHEN isnan(amt) THEN NULL ELSE amt END AS amt,
       "first" AS customer_first_name, "last" AS customer_last_name, gender, street, city, state, zip,
       lat, "long", CAST(city_pop AS INTEGER) AS city_pop, job, dob, merch_lat, merch_long,
       CAST(is_fraud AS INTEGER) AS is_fraud
FROM {history}
