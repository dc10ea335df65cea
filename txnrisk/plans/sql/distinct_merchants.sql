SELECT DISTINCT merchant FROM txn_history WHERE merchant IS NOT NULL
