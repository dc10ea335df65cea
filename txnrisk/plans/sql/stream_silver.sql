SELECT * FROM silver_topic
