SELECT event_timestamp, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(ts) AS INTEGER) AS day_of_week, coalesce(dayofweek(ts) IN (0, 6), false) AS is_weekend,
       CASE WHEN hour(ts) BETWEEN 6 AND 21 THEN 'Day' ELSE 'Night' END AS time_period
FROM (SELECT DISTINCT event_timestamp, (CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S') END) AS ts FROM silver WHERE event_timestamp IS NOT NULL)
