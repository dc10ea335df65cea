SELECT * FROM (
  SELECT row_index, lag(row_index) OVER card AS previous_row_index,
    CASE WHEN merch_lat = lag(merch_lat) OVER card AND merch_long = lag(merch_long) OVER card THEN 0.0 ELSE
      2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(merch_lat - lag(merch_lat) OVER card) / 2), 2)
        + cos(radians(merch_lat)) * cos(radians(lag(merch_lat) OVER card)) * pow(sin(radians(merch_long - lag(merch_long) OVER card) / 2), 2)))) END
      AS distance_km,
    unix_time - lag(unix_time) OVER card AS seconds_between
  FROM txn_history
  WHERE cc_num IS NOT NULL AND unix_time IS NOT NULL AND merch_lat BETWEEN -90 AND 90 AND merch_long BETWEEN -180 AND 180
  WINDOW card AS (PARTITION BY cc_num ORDER BY unix_time, row_index))
WHERE distance_km * 3600 > 900 * seconds_between
