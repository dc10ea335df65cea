SELECT transaction_id, event_timestamp, cc_num, merchant, category, amt, customer_first_name, customer_last_name, gender, street, city, state, zip, lat, "long", city_pop, job, dob, merch_lat, merch_long, is_fraud
FROM topic_parsed
