SELECT 'transaction_id' AS column_name, count(DISTINCT "transaction_id") AS distinct_count FROM canonical
UNION ALL
SELECT 'event_timestamp' AS column_name, count(DISTINCT "event_timestamp") AS distinct_count FROM canonical
UNION ALL
SELECT 'cc_num' AS column_name, count(DISTINCT "cc_num") AS distinct_count FROM canonical
UNION ALL
SELECT 'merchant' AS column_name, count(DISTINCT "merchant") AS distinct_count FROM canonical
UNION ALL
SELECT 'category' AS column_name, count(DISTINCT "category") AS distinct_count FROM canonical
UNION ALL
SELECT 'amt' AS column_name, count(DISTINCT "amt") AS distinct_count FROM canonical
UNION ALL
SELECT 'customer_first_name' AS column_name, count(DISTINCT "customer_first_name") AS distinct_count FROM canonical
UNION ALL
SELECT 'customer_last_name' AS column_name, count(DISTINCT "customer_last_name") AS distinct_count FROM canonical
UNION ALL
SELECT 'gender' AS column_name, count(DISTINCT "gender") AS distinct_count FROM canonical
UNION ALL
SELECT 'street' AS column_name, count(DISTINCT "street") AS distinct_count FROM canonical
UNION ALL
SELECT 'city' AS column_name, count(DISTINCT "city") AS distinct_count FROM canonical
UNION ALL
SELECT 'state' AS column_name, count(DISTINCT "state") AS distinct_count FROM canonical
UNION ALL
SELECT 'zip' AS column_name, count(DISTINCT "zip") AS distinct_count FROM canonical
UNION ALL
SELECT 'lat' AS column_name, count(DISTINCT "lat") AS distinct_count FROM canonical
UNION ALL
SELECT 'long' AS column_name, count(DISTINCT "long") AS distinct_count FROM canonical
UNION ALL
SELECT 'city_pop' AS column_name, count(DISTINCT "city_pop") AS distinct_count FROM canonical
UNION ALL
SELECT 'job' AS column_name, count(DISTINCT "job") AS distinct_count FROM canonical
UNION ALL
SELECT 'dob' AS column_name, count(DISTINCT "dob") AS distinct_count FROM canonical
UNION ALL
SELECT 'merch_lat' AS column_name, count(DISTINCT "merch_lat") AS distinct_count FROM canonical
UNION ALL
SELECT 'merch_long' AS column_name, count(DISTINCT "merch_long") AS distinct_count FROM canonical
UNION ALL
SELECT 'is_fraud' AS column_name, count(DISTINCT "is_fraud") AS distinct_count FROM canonical
