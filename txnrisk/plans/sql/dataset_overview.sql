SELECT 1 AS position, 'row_index' AS column_name, 'bigint' AS data_type, count("row_index") AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 2 AS position, 'trans_date_trans_time' AS column_name, 'string' AS data_type, count("trans_date_trans_time") AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 3 AS position, 'cc_num' AS column_name, 'string' AS data_type, count("cc_num") AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 4 AS position, 'merchant' AS column_name, 'string' AS data_type, count("merchant") AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 5 AS position, 'category' AS column_name, 'string' AS data_type, count("category") AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 6 AS position, 'amt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "amt" IS NOT NULL AND NOT isnan("amt")) AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 7 AS position, 'first' AS column_name, 'string' AS data_type, count("first") AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 8 AS position, 'last' AS column_name, 'string' AS data_type, count("last") AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 9 AS position, 'gender' AS column_name, 'string' AS data_type, count("gender") AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 10 AS position, 'street' AS column_name, 'string' AS data_type, count("street") AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 11 AS position, 'city' AS column_name, 'string' AS data_type, count("city") AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 12 AS position, 'state' AS column_name, 'string' AS data_type, count("state") AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 13 AS position, 'zip' AS column_name, 'string' AS data_type, count("zip") AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 14 AS position, 'lat' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "lat" IS NOT NULL AND NOT isnan("lat")) AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 15 AS position, 'long' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "long" IS NOT NULL AND NOT isnan("long")) AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 16 AS position, 'city_pop' AS column_name, 'bigint' AS data_type, count("city_pop") AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 17 AS position, 'job' AS column_name, 'string' AS data_type, count("job") AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 18 AS position, 'dob' AS column_name, 'string' AS data_type, count("dob") AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 19 AS position, 'trans_num' AS column_name, 'string' AS data_type, count("trans_num") AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 20 AS position, 'unix_time' AS column_name, 'bigint' AS data_type, count("unix_time") AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 21 AS position, 'merch_lat' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "merch_lat" IS NOT NULL AND NOT isnan("merch_lat")) AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 22 AS position, 'merch_long' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "merch_long" IS NOT NULL AND NOT isnan("merch_long")) AS non_null_count, count(*) AS row_count FROM txn_history
UNION ALL
SELECT 23 AS position, 'is_fraud' AS column_name, 'bigint' AS data_type, count("is_fraud") AS non_null_count, count(*) AS row_count FROM txn_history
