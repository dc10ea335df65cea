SELECT 'row_index' AS column_name, count((CASE WHEN isnan(CAST("row_index" AS DOUBLE)) THEN NULL ELSE CAST("row_index" AS DOUBLE) END)) AS count, avg((CASE WHEN isnan(CAST("row_index" AS DOUBLE)) THEN NULL ELSE CAST("row_index" AS DOUBLE) END)) AS mean, stddev_samp((CASE WHEN isnan(CAST("row_index" AS DOUBLE)) THEN NULL ELSE CAST("row_index" AS DOUBLE) END)) AS std, min((CASE WHEN isnan(CAST("row_index" AS DOUBLE)) THEN NULL ELSE CAST("row_index" AS DOUBLE) END)) AS min,
       quantile_cont((CASE WHEN isnan(CAST("row_index" AS DOUBLE)) THEN NULL ELSE CAST("row_index" AS DOUBLE) END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(CAST("row_index" AS DOUBLE)) THEN NULL ELSE CAST("row_index" AS DOUBLE) END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(CAST("row_index" AS DOUBLE)) THEN NULL ELSE CAST("row_index" AS DOUBLE) END), 0.75) AS p75, max((CASE WHEN isnan(CAST("row_index" AS DOUBLE)) THEN NULL ELSE CAST("row_index" AS DOUBLE) END)) AS max FROM txn_history
UNION ALL
SELECT 'amt' AS column_name, count((CASE WHEN isnan(CAST("amt" AS DOUBLE)) THEN NULL ELSE CAST("amt" AS DOUBLE) END)) AS count, avg((CASE WHEN isnan(CAST("amt" AS DOUBLE)) THEN NULL ELSE CAST("amt" AS DOUBLE) END)) AS mean, stddev_samp((CASE WHEN isnan(CAST("amt" AS DOUBLE)) THEN NULL ELSE CAST("amt" AS DOUBLE) END)) AS std, min((CASE WHEN isnan(CAST("amt" AS DOUBLE)) THEN NULL ELSE CAST("amt" AS DOUBLE) END)) AS min,
       quantile_cont((CASE WHEN isnan(CAST("amt" AS DOUBLE)) THEN NULL ELSE CAST("amt" AS DOUBLE) END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(CAST("amt" AS DOUBLE)) THEN NULL ELSE CAST("amt" AS DOUBLE) END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(CAST("amt" AS DOUBLE)) THEN NULL ELSE CAST("amt" AS DOUBLE) END), 0.75) AS p75, max((CASE WHEN isnan(CAST("amt" AS DOUBLE)) THEN NULL ELSE CAST("amt" AS DOUBLE) END)) AS max FROM txn_history
UNION ALL
SELECT 'lat' AS column_name, count((CASE WHEN isnan(CAST("lat" AS DOUBLE)) THEN NULL ELSE CAST("lat" AS DOUBLE) END)) AS count, avg((CASE WHEN isnan(CAST("lat" AS DOUBLE)) THEN NULL ELSE CAST("lat" AS DOUBLE) END)) AS mean, stddev_samp((CASE WHEN isnan(CAST("lat" AS DOUBLE)) THEN NULL ELSE CAST("lat" AS DOUBLE) END)) AS std, min((CASE WHEN isnan(CAST("lat" AS DOUBLE)) THEN NULL ELSE CAST("lat" AS DOUBLE) END)) AS min,
       quantile_cont((CASE WHEN isnan(CAST("lat" AS DOUBLE)) THEN NULL ELSE CAST("lat" AS DOUBLE) END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(CAST("lat" AS DOUBLE)) THEN NULL ELSE CAST("lat" AS DOUBLE) END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(CAST("lat" AS DOUBLE)) THEN NULL ELSE CAST("lat" AS DOUBLE) END), 0.75) AS p75, max((CASE WHEN isnan(CAST("lat" AS DOUBLE)) THEN NULL ELSE CAST("lat" AS DOUBLE) END)) AS max FROM txn_history
UNION ALL
SELECT 'long' AS column_name, count((CASE WHEN isnan(CAST("long" AS DOUBLE)) THEN NULL ELSE CAST("long" AS DOUBLE) END)) AS count, avg((CASE WHEN isnan(CAST("long" AS DOUBLE)) THEN NULL ELSE CAST("long" AS DOUBLE) END)) AS mean, stddev_samp((CASE WHEN isnan(CAST("long" AS DOUBLE)) THEN NULL ELSE CAST("long" AS DOUBLE) END)) AS std, min((CASE WHEN isnan(CAST("long" AS DOUBLE)) THEN NULL ELSE CAST("long" AS DOUBLE) END)) AS min,
       quantile_cont((CASE WHEN isnan(CAST("long" AS DOUBLE)) THEN NULL ELSE CAST("long" AS DOUBLE) END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(CAST("long" AS DOUBLE)) THEN NULL ELSE CAST("long" AS DOUBLE) END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(CAST("long" AS DOUBLE)) THEN NULL ELSE CAST("long" AS DOUBLE) END), 0.75) AS p75, max((CASE WHEN isnan(CAST("long" AS DOUBLE)) THEN NULL ELSE CAST("long" AS DOUBLE) END)) AS max FROM txn_history
UNION ALL
SELECT 'city_pop' AS column_name, count((CASE WHEN isnan(CAST("city_pop" AS DOUBLE)) THEN NULL ELSE CAST("city_pop" AS DOUBLE) END)) AS count, avg((CASE WHEN isnan(CAST("city_pop" AS DOUBLE)) THEN NULL ELSE CAST("city_pop" AS DOUBLE) END)) AS mean, stddev_samp((CASE WHEN isnan(CAST("city_pop" AS DOUBLE)) THEN NULL ELSE CAST("city_pop" AS DOUBLE) END)) AS std, min((CASE WHEN isnan(CAST("city_pop" AS DOUBLE)) THEN NULL ELSE CAST("city_pop" AS DOUBLE) END)) AS min,
       quantile_cont((CASE WHEN isnan(CAST("city_pop" AS DOUBLE)) THEN NULL ELSE CAST("city_pop" AS DOUBLE) END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(CAST("city_pop" AS DOUBLE)) THEN NULL ELSE CAST("city_pop" AS DOUBLE) END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(CAST("city_pop" AS DOUBLE)) THEN NULL ELSE CAST("city_pop" AS DOUBLE) END), 0.75) AS p75, max((CASE WHEN isnan(CAST("city_pop" AS DOUBLE)) THEN NULL ELSE CAST("city_pop" AS DOUBLE) END)) AS max FROM txn_history
UNION ALL
SELECT 'unix_time' AS column_name, count((CASE WHEN isnan(CAST("unix_time" AS DOUBLE)) THEN NULL ELSE CAST("unix_time" AS DOUBLE) END)) AS count, avg((CASE WHEN isnan(CAST("unix_time" AS DOUBLE)) THEN NULL ELSE CAST("unix_time" AS DOUBLE) END)) AS mean, stddev_samp((CASE WHEN isnan(CAST("unix_time" AS DOUBLE)) THEN NULL ELSE CAST("unix_time" AS DOUBLE) END)) AS std, min((CASE WHEN isnan(CAST("unix_time" AS DOUBLE)) THEN NULL ELSE CAST("unix_time" AS DOUBLE) END)) AS min,
       quantile_cont((CASE WHEN isnan(CAST("unix_time" AS DOUBLE)) THEN NULL ELSE CAST("unix_time" AS DOUBLE) END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(CAST("unix_time" AS DOUBLE)) THEN NULL ELSE CAST("unix_time" AS DOUBLE) END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(CAST("unix_time" AS DOUBLE)) THEN NULL ELSE CAST("unix_time" AS DOUBLE) END), 0.75) AS p75, max((CASE WHEN isnan(CAST("unix_time" AS DOUBLE)) THEN NULL ELSE CAST("unix_time" AS DOUBLE) END)) AS max FROM txn_history
UNION ALL
SELECT 'merch_lat' AS column_name, count((CASE WHEN isnan(CAST("merch_lat" AS DOUBLE)) THEN NULL ELSE CAST("merch_lat" AS DOUBLE) END)) AS count, avg((CASE WHEN isnan(CAST("merch_lat" AS DOUBLE)) THEN NULL ELSE CAST("merch_lat" AS DOUBLE) END)) AS mean, stddev_samp((CASE WHEN isnan(CAST("merch_lat" AS DOUBLE)) THEN NULL ELSE CAST("merch_lat" AS DOUBLE) END)) AS std, min((CASE WHEN isnan(CAST("merch_lat" AS DOUBLE)) THEN NULL ELSE CAST("merch_lat" AS DOUBLE) END)) AS min,
       quantile_cont((CASE WHEN isnan(CAST("merch_lat" AS DOUBLE)) THEN NULL ELSE CAST("merch_lat" AS DOUBLE) END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(CAST("merch_lat" AS DOUBLE)) THEN NULL ELSE CAST("merch_lat" AS DOUBLE) END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(CAST("merch_lat" AS DOUBLE)) THEN NULL ELSE CAST("merch_lat" AS DOUBLE) END), 0.75) AS p75, max((CASE WHEN isnan(CAST("merch_lat" AS DOUBLE)) THEN NULL ELSE CAST("merch_lat" AS DOUBLE) END)) AS max FROM txn_history
UNION ALL
SELECT 'merch_long' AS column_name, count((CASE WHEN isnan(CAST("merch_long" AS DOUBLE)) THEN NULL ELSE CAST("merch_long" AS DOUBLE) END)) AS count, avg((CASE WHEN isnan(CAST("merch_long" AS DOUBLE)) THEN NULL ELSE CAST("merch_long" AS DOUBLE) END)) AS mean, stddev_samp((CASE WHEN isnan(CAST("merch_long" AS DOUBLE)) THEN NULL ELSE CAST("merch_long" AS DOUBLE) END)) AS std, min((CASE WHEN isnan(CAST("merch_long" AS DOUBLE)) THEN NULL ELSE CAST("merch_long" AS DOUBLE) END)) AS min,
       quantile_cont((CASE WHEN isnan(CAST("merch_long" AS DOUBLE)) THEN NULL ELSE CAST("merch_long" AS DOUBLE) END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(CAST("merch_long" AS DOUBLE)) THEN NULL ELSE CAST("merch_long" AS DOUBLE) END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(CAST("merch_long" AS DOUBLE)) THEN NULL ELSE CAST("merch_long" AS DOUBLE) END), 0.75) AS p75, max((CASE WHEN isnan(CAST("merch_long" AS DOUBLE)) THEN NULL ELSE CAST("merch_long" AS DOUBLE) END)) AS max FROM txn_history
UNION ALL
SELECT 'is_fraud' AS column_name, count((CASE WHEN isnan(CAST("is_fraud" AS DOUBLE)) THEN NULL ELSE CAST("is_fraud" AS DOUBLE) END)) AS count, avg((CASE WHEN isnan(CAST("is_fraud" AS DOUBLE)) THEN NULL ELSE CAST("is_fraud" AS DOUBLE) END)) AS mean, stddev_samp((CASE WHEN isnan(CAST("is_fraud" AS DOUBLE)) THEN NULL ELSE CAST("is_fraud" AS DOUBLE) END)) AS std, min((CASE WHEN isnan(CAST("is_fraud" AS DOUBLE)) THEN NULL ELSE CAST("is_fraud" AS DOUBLE) END)) AS min,
       quantile_cont((CASE WHEN isnan(CAST("is_fraud" AS DOUBLE)) THEN NULL ELSE CAST("is_fraud" AS DOUBLE) END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(CAST("is_fraud" AS DOUBLE)) THEN NULL ELSE CAST("is_fraud" AS DOUBLE) END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(CAST("is_fraud" AS DOUBLE)) THEN NULL ELSE CAST("is_fraud" AS DOUBLE) END), 0.75) AS p75, max((CASE WHEN isnan(CAST("is_fraud" AS DOUBLE)) THEN NULL ELSE CAST("is_fraud" AS DOUBLE) END)) AS max FROM txn_history
