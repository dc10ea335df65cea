SELECT merchant, risk_score, is_blacklisted, last_flagged_date, compliance_status, last_updated FROM feed_records WHERE is_valid
