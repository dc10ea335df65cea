SELECT (SELECT count(*) FROM canonical) AS bronze_transactions_rows,
       (SELECT count(*) FROM merchant_updates) AS bronze_merchant_updates_rows,
       (SELECT count(*) FROM silver) AS silver_rows,
       (SELECT count(transaction_id) FROM canonical) AS non_null_transaction_ids,
       (SELECT count(*) FILTER (WHERE is_fraud = 1) FROM canonical) AS labelled_fraud_rows
