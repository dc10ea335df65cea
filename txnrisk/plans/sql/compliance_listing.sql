SELECT DISTINCT merchant, category, compliance_status FROM silver
ORDER BY compliance_status NULLS LAST, category NULLS LAST, merchant NULLS LAST
