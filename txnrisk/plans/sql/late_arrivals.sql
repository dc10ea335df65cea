WITH parsed AS (
    SELECT "timestamp" AS arrived,
           CASE WHEN json_valid(decode(value)) AND json_type(CAST(decode(value) AS JSON)) = 'OBJECT'
                THEN json_extract_string(decode(value), '$.event_timestamp') END AS event_timestamp
    FROM txn_topic
),
timed AS (
    SELECT CAST(timezone('UTC', arrived) AS DATE) AS arrival_date,
           CAST(floor(epoch(arrived)) AS BIGINT)
             - CAST(epoch(CASE WHEN regexp_full_match(event_timestamp,
                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS lateness
    FROM parsed
)
SELECT arrival_date, count(*) AS records, count(*) FILTER (WHERE lateness > 3600) AS late_records,
       max(lateness) AS max_lateness_seconds
FROM timed
GROUP BY arrival_date
ORDER BY arrival_date
