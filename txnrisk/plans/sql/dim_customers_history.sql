WITH marked AS (
  SELECT *, CASE WHEN zip IS NOT DISTINCT FROM lag(zip) OVER card THEN 0 ELSE 1 END AS starts
  FROM txn_history WHERE cc_num IS NOT NULL AND zip IS NOT NULL AND unix_time IS NOT NULL
  WINDOW card AS (PARTITION BY cc_num ORDER BY unix_time, row_index)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY cc_num ORDER BY unix_time, row_index) AS version,
    row_number() OVER (PARTITION BY cc_num ORDER BY unix_time, row_index) AS place
  FROM marked),
versions AS (
  SELECT cc_num, version, any_value(zip) AS zip, min(unix_time) AS since, count(*) AS txn_count,
    arg_max(gender, place) AS gender, arg_max(state, place) AS state, arg_max(city, place) AS city, arg_max(job, place) AS job,
    arg_max(coalesce(dob, ''), place) AS dob
  FROM numbered GROUP BY ALL),
aged AS (
  SELECT *, lead(since) OVER (PARTITION BY cc_num ORDER BY version) AS until,
    floor(date_diff('day', CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dob AS DATE) END, DATE '2025-02-01') / 365.25) AS age
  FROM versions)
SELECT sha256(cc_num) AS customer_id, version::INT AS version, gender, state, city, zip, job,
  CASE WHEN age < 26 THEN '18-25' WHEN age < 36 THEN '26-35' WHEN age < 51 THEN '36-50' WHEN age < 66 THEN '51-65' ELSE '65+' END AS age_group,
  make_timestamp(since * 1000000) AS valid_from, make_timestamp(until * 1000000) AS valid_to, until IS NULL AS is_current, txn_count
FROM aged
