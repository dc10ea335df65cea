"""Runnable jobs: each reads the project tables from a folder and returns its result DataFrame.

A folder holds one Parquet file or folder per table (``txn_history``,
``txn_holdout``, ``txn_topic``, ``merchant_updates``, ``merchant_drops``).
Jobs that write layer tables or checkpoints put them in a fresh folder below
the session's lake root (see :mod:`txnrisk.session`).
"""
