SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE merchant IN (SELECT merchant FROM latest)) AS matched_rows,
       count(*) FILTER (WHERE merchant IS NOT NULL AND merchant NOT IN (SELECT merchant FROM latest)) AS unmatched_rows,
       count(*) FILTER (WHERE merchant IS NULL) AS null_merchant_rows,
       CASE WHEN count(*) FILTER (WHERE merchant IN (SELECT merchant FROM latest)) IS NULL OR count(*) = 0 THEN NULL ELSE CAST(sign(count(*) FILTER (WHERE merchant IN (SELECT merchant FROM latest))) * ((20000 * abs(CAST(count(*) FILTER (WHERE merchant IN (SELECT merchant FROM latest)) AS HUGEINT)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 END AS match_rate_pct
FROM canonical
