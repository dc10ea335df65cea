SELECT CAST((SELECT count(*) FROM canonical) - (SELECT count(*) FROM (SELECT DISTINCT * FROM canonical)) AS BIGINT) AS duplicate_rows
