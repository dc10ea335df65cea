SELECT merchant, is_blacklisted FROM merchant_updates WHERE is_blacklisted
