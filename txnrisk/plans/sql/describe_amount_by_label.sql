SELECT is_fraud, count((CASE WHEN isnan(CAST("amt" AS DOUBLE)) THEN NULL ELSE CAST("amt" AS DOUBLE) END)) AS count, avg((CASE WHEN isnan(CAST("amt" AS DOUBLE)) THEN NULL ELSE CAST("amt" AS DOUBLE) END)) AS mean, stddev_samp((CASE WHEN isnan(CAST("amt" AS DOUBLE)) THEN NULL ELSE CAST("amt" AS DOUBLE) END)) AS std, min((CASE WHEN isnan(CAST("amt" AS DOUBLE)) THEN NULL ELSE CAST("amt" AS DOUBLE) END)) AS min,
       quantile_cont((CASE WHEN isnan(CAST("amt" AS DOUBLE)) THEN NULL ELSE CAST("amt" AS DOUBLE) END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(CAST("amt" AS DOUBLE)) THEN NULL ELSE CAST("amt" AS DOUBLE) END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(CAST("amt" AS DOUBLE)) THEN NULL ELSE CAST("amt" AS DOUBLE) END), 0.75) AS p75, max((CASE WHEN isnan(CAST("amt" AS DOUBLE)) THEN NULL ELSE CAST("amt" AS DOUBLE) END)) AS max FROM canonical WHERE is_fraud IS NOT NULL GROUP BY is_fraud
ORDER BY is_fraud
