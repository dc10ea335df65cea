SELECT transaction_id, count(*) AS duplicate_count FROM canonical GROUP BY 1 HAVING count(*) > 1
ORDER BY duplicate_count DESC, transaction_id NULLS LAST
