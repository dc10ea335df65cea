SELECT u.merchant, count(*) AS records, min(u.last_updated) AS first_updated, max(u.last_updated) AS last_updated,
       min(u.risk_score) AS min_risk_score, max(u.risk_score) AS max_risk_score,
       any_value(l.risk_score) AS latest_risk_score,
       count(*) FILTER (WHERE u.is_blacklisted) AS blacklisted_records,
       count(DISTINCT u.compliance_status) AS statuses
FROM merchant_updates u
JOIN latest l ON u.merchant = l.merchant
WHERE u.merchant IS NOT NULL
GROUP BY u.merchant
