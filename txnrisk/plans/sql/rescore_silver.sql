WITH records AS (
  SELECT "partition", "offset", "timestamp", transaction_id, merchant, amt,
    count(transaction_id) OVER (PARTITION BY floor(epoch("timestamp") / 3600), cc_num) AS velocity
  FROM topic_parsed),
timed AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?') THEN last_updated || 'Z' END AS TIMESTAMPTZ) AS known_from
  FROM merchant_updates),
known AS (
  SELECT r."partition", r."offset", t.risk_score, t.is_blacklisted
  FROM records r JOIN timed t ON t.merchant = r.merchant AND t.known_from <= r."timestamp"::TIMESTAMPTZ
  QUALIFY row_number() OVER (PARTITION BY r."partition", r."offset" ORDER BY t.last_updated DESC, t.risk_score DESC NULLS LAST,
    t.is_blacklisted DESC NULLS LAST, t.compliance_status DESC NULLS LAST, t.last_flagged_date DESC NULLS LAST) = 1),
scored AS (
  SELECT r."partition", r."offset", r.transaction_id,
    CASE WHEN r.amt > 200 THEN 25 ELSE 0 END + CASE WHEN r.velocity >= 3 THEN 30 ELSE 0 END AS own,
    CASE WHEN k.risk_score >= 70 THEN 25 ELSE 0 END + CASE WHEN k.is_blacklisted THEN 20 ELSE 0 END AS merchant_then,
    CASE WHEN l.risk_score >= 70 THEN 25 ELSE 0 END + CASE WHEN l.is_blacklisted THEN 20 ELSE 0 END AS merchant_now
  FROM records r LEFT JOIN known k USING ("partition", "offset") LEFT JOIN latest l ON l.merchant = r.merchant)
SELECT "partition", "offset", transaction_id, (own + merchant_then)::INT AS score_on_arrival, (own + merchant_now)::INT AS score_now,
  own + merchant_then >= 50 AS flagged_on_arrival, own + merchant_now >= 50 AS flagged_now
FROM scored WHERE merchant_then <> merchant_now
