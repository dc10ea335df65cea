SELECT merchant, risk_score, is_blacklisted, last_flagged_date, compliance_status, last_updated
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY merchant
        ORDER BY last_updated DESC NULLS LAST, risk_score DESC NULLS LAST, is_blacklisted DESC NULLS LAST,
                 compliance_status DESC NULLS LAST, last_flagged_date DESC NULLS LAST) AS rn
    FROM merchant_updates
    WHERE merchant IS NOT NULL
)
WHERE rn = 1
