SELECT merchant, risk_score FROM merchant_updates WHERE risk_score > 70
