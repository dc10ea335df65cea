WITH masked AS (
    SELECT c.cc_num,
           regexp_replace(c.customer_first_name, '[^\n]+', '***MASKED***', 'g') AS customer_first_name,
           regexp_replace(c.customer_last_name, '[^\n]+', '***MASKED***', 'g') AS customer_last_name,
           regexp_replace(c.street, '[^\n]+', '***MASKED***', 'g') AS street,
           regexp_replace(c.dob, '[^\n]+', '***MASKED***', 'g') AS dob,
           [c.transaction_id, c.event_timestamp, sha256(c.cc_num), c.merchant, c.category, c.gender, c.city, c.state,
            c.zip, c.job, l.last_flagged_date, l.compliance_status, l.last_updated] AS other_text
    FROM canonical c
    LEFT JOIN latest l ON c.merchant = l.merchant
),
checked AS (
    SELECT *,
           [customer_first_name, customer_last_name, street, dob] AS personal,
           list_concat([customer_first_name, customer_last_name, street, dob], other_text) AS all_text
    FROM masked
)
SELECT count(*) AS rows_checked,
       count(*) FILTER (WHERE len(list_filter(
           flatten(list_transform(personal, lambda x: string_split(coalesce(x, ''), chr(10)))),
           lambda line: line <> '' AND line <> '***MASKED***')) > 0) AS unmasked_rows,
       count(*) FILTER (WHERE cc_num IS NOT NULL AND len(list_filter(all_text, lambda t: contains(t, cc_num))) > 0)
           AS card_number_leaks
FROM checked
