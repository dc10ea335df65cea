SELECT file_path, position,
  encode(CAST(to_json({merchant: merchant, risk_score: risk_score, is_blacklisted: is_blacklisted, last_flagged_date: last_flagged_date,
    compliance_status: compliance_status, last_updated: last_updated}) AS VARCHAR)) AS value
FROM feed_records WHERE is_valid
