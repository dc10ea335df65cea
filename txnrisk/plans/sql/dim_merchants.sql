SELECT merchant AS merchant_id, category AS merchant_category, risk_score, is_blacklisted, compliance_status
FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant ORDER BY event_timestamp DESC NULLS LAST, transaction_id DESC NULLS LAST,
           category DESC NULLS LAST, risk_score DESC NULLS LAST, is_blacklisted DESC NULLS LAST, compliance_status DESC NULLS LAST) AS rn
    FROM silver WHERE merchant IS NOT NULL
) WHERE rn = 1
