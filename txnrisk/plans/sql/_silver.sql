SELECT transaction_id, event_timestamp, cc_num_hash, merchant, category, amt, customer_first_name,
       customer_last_name, gender, street, city, state, zip, lat, "long", city_pop, job, dob, merch_lat,
       merch_long, is_fraud, risk_score, is_blacklisted, last_flagged_date, compliance_status, last_updated,
       txn_count_in_batch, high_amount_flag, high_velocity_flag, high_risk_merchant_flag,
       blacklisted_merchant_flag,
       CAST(25 * high_amount_flag + 30 * high_velocity_flag + 25 * high_risk_merchant_flag
            + 20 * blacklisted_merchant_flag AS INTEGER) AS risk_score_computed,
       age_group,
       (25 * high_amount_flag + 30 * high_velocity_flag + 25 * high_risk_merchant_flag
            + 20 * blacklisted_merchant_flag) >= 50 AS fraud_flag,
       batch_id
FROM (
    SELECT e.*,
           CASE WHEN amt > 200 THEN 1 ELSE 0 END AS high_amount_flag,
           CASE WHEN txn_count_in_batch >= 3 THEN 1 ELSE 0 END AS high_velocity_flag,
           CASE WHEN risk_score >= 70 THEN 1 ELSE 0 END AS high_risk_merchant_flag,
           CASE WHEN is_blacklisted THEN 1 ELSE 0 END AS blacklisted_merchant_flag
    FROM (
        SELECT c.transaction_id, c.event_timestamp, sha256(c.cc_num) AS cc_num_hash, c.merchant, c.category,
               c.amt,
               regexp_replace(c.customer_first_name, '[^\n]+', '***MASKED***', 'g') AS customer_first_name,
               regexp_replace(c.customer_last_name, '[^\n]+', '***MASKED***', 'g') AS customer_last_name,
               c.gender,
               regexp_replace(c.street, '[^\n]+', '***MASKED***', 'g') AS street,
               c.city, c.state, c.zip, c.lat, c."long", c.city_pop, c.job,
               regexp_replace(c.dob, '[^\n]+', '***MASKED***', 'g') AS dob,
               c.merch_lat, c.merch_long, c.is_fraud,
               l.risk_score, l.is_blacklisted, l.last_flagged_date, l.compliance_status, l.last_updated,
               CAST(count(c.transaction_id) OVER (PARTITION BY c.batch_id, sha256(c.cc_num)) AS INTEGER)
                   AS txn_count_in_batch,
               CASE WHEN c.age < 26 THEN '18-25' WHEN c.age < 36 THEN '26-35' WHEN c.age < 51 THEN '36-50'
                    WHEN c.age < 66 THEN '51-65' ELSE '65+' END AS age_group,
               c.batch_id
        FROM (
            SELECT *,
                   {batch_id} AS batch_id,
                   trunc(date_diff('day',
                       CAST(CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                 THEN try_strptime(dob, '%Y-%m-%d') END AS DATE),
                       DATE '2025-02-01') / 365.25) AS age
            FROM {canonical}
        ) c
        LEFT JOIN latest l ON c.merchant = l.merchant
    ) e
)
