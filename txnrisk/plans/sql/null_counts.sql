SELECT 'transaction_id' AS column_name, count(*) FILTER (WHERE "transaction_id" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'event_timestamp' AS column_name, count(*) FILTER (WHERE "event_timestamp" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'cc_num' AS column_name, count(*) FILTER (WHERE "cc_num" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'merchant' AS column_name, count(*) FILTER (WHERE "merchant" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'category' AS column_name, count(*) FILTER (WHERE "category" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'amt' AS column_name, count(*) FILTER (WHERE "amt" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'customer_first_name' AS column_name, count(*) FILTER (WHERE "customer_first_name" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'customer_last_name' AS column_name, count(*) FILTER (WHERE "customer_last_name" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE "gender" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'street' AS column_name, count(*) FILTER (WHERE "street" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'city' AS column_name, count(*) FILTER (WHERE "city" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'state' AS column_name, count(*) FILTER (WHERE "state" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'zip' AS column_name, count(*) FILTER (WHERE "zip" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'lat' AS column_name, count(*) FILTER (WHERE "lat" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'long' AS column_name, count(*) FILTER (WHERE "long" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'city_pop' AS column_name, count(*) FILTER (WHERE "city_pop" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'job' AS column_name, count(*) FILTER (WHERE "job" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'dob' AS column_name, count(*) FILTER (WHERE "dob" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'merch_lat' AS column_name, count(*) FILTER (WHERE "merch_lat" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'merch_long' AS column_name, count(*) FILTER (WHERE "merch_long" IS NULL) AS null_count FROM canonical
UNION ALL
SELECT 'is_fraud' AS column_name, count(*) FILTER (WHERE "is_fraud" IS NULL) AS null_count FROM canonical
