"""Structured Streaming jobs: Bronze transactions, the merchant feed, Silver and running alert totals.

Every job checkpoints its progress, and every write is idempotent per
micro-batch (Spark's exactly-once file sink, or an overwrite of the partitions
a micro-batch owns), so a stopped or failed job resumes without losing or
repeating rows.
"""
