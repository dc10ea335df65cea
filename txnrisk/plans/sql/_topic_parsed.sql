-- Topic records parsed the way Spark's JSON reader fills a typed schema: a value that does not
-- fit its column is null, numbers in text columns keep their text, a bare NaN amount is null.
SELECT "timestamp", "partition", "offset",
       CASE json_type(j, '$.transaction_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.transaction_id') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.transaction_id') AS VARCHAR) END AS transaction_id,
       CASE json_type(j, '$.event_timestamp') WHEN 'VARCHAR' THEN json_extract_string(j, '$.event_timestamp') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.event_timestamp') AS VARCHAR) END AS event_timestamp,
       CASE json_type(j, '$.cc_num') WHEN 'VARCHAR' THEN json_extract_string(j, '$.cc_num') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.cc_num') AS VARCHAR) END AS cc_num,
       CASE json_type(j, '$.merchant') WHEN 'VARCHAR' THEN json_extract_string(j, '$.merchant') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.merchant') AS VARCHAR) END AS merchant,
       CASE json_type(j, '$.category') WHEN 'VARCHAR' THEN json_extract_string(j, '$.category') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.category') AS VARCHAR) END AS category,
       CASE WHEN json_type(j, '$.amt') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.amt') AS DOUBLE) END AS amt,
       CASE json_type(j, '$.customer_first_name') WHEN 'VARCHAR' THEN json_extract_string(j, '$.customer_first_name') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.customer_first_name') AS VARCHAR) END AS customer_first_name,
       CASE json_type(j, '$.customer_last_name') WHEN 'VARCHAR' THEN json_extract_string(j, '$.customer_last_name') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.customer_last_name') AS VARCHAR) END AS customer_last_name,
       CASE json_type(j, '$.gender') WHEN 'VARCHAR' THEN json_extract_string(j, '$.gender') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.gender') AS VARCHAR) END AS gender,
       CASE json_type(j, '$.street') WHEN 'VARCHAR' THEN json_extract_string(j, '$.street') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.street') AS VARCHAR) END AS street,
       CASE json_type(j, '$.city') WHEN 'VARCHAR' THEN json_extract_string(j, '$.city') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.city') AS VARCHAR) END AS city,
       CASE json_type(j, '$.state') WHEN 'VARCHAR' THEN json_extract_string(j, '$.state') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.state') AS VARCHAR) END AS state,
       CASE json_type(j, '$.zip') WHEN 'VARCHAR' THEN json_extract_string(j, '$.zip') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.zip') AS VARCHAR) END AS zip,
       CASE WHEN json_type(j, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.lat') AS DOUBLE) END AS lat,
       CASE WHEN json_type(j, '$.long') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.long') AS DOUBLE) END AS "long",
       CASE WHEN json_type(j, '$.city_pop') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.city_pop') AS INTEGER) END AS city_pop,
       CASE json_type(j, '$.job') WHEN 'VARCHAR' THEN json_extract_string(j, '$.job') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.job') AS VARCHAR) END AS job,
       CASE json_type(j, '$.dob') WHEN 'VARCHAR' THEN json_extract_string(j, '$.dob') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.dob') AS VARCHAR) END AS dob,
       CASE WHEN json_type(j, '$.merch_lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.merch_lat') AS DOUBLE) END AS merch_lat,
       CASE WHEN json_type(j, '$.merch_long') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.merch_long') AS DOUBLE) END AS merch_long,
       CASE WHEN json_type(j, '$.is_fraud') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.is_fraud') AS INTEGER) END AS is_fraud
FROM (
    SELECT "timestamp", "partition", "offset",
           CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS j
    FROM (
        SELECT "timestamp", "partition", "offset", regexp_replace(decode(value), '(:\s*)NaN(\s*[,}])', '\1null\2', 'g') AS v
        FROM txn_topic
    )
)
