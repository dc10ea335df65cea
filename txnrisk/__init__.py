"""txnrisk: card-transaction fraud analytics on Apache Spark.

The package turns raw card transactions and a merchant-risk feed into layered
tables (Bronze, Silver, Gold), scores every transaction with configurable
amount, velocity and merchant rules, and derives fraud reports, detection
metrics, data profiles, data-quality checks and alert records.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL built-ins, so batch jobs and Structured Streaming micro-batches
share the same code and Catalyst plans the work.

Layout:

* ``txnrisk.functions``  column expressions (time parsing, masking, rounding)
* ``txnrisk.sources``    readers and writers (history export, topic, drop zone)
* ``txnrisk.operators``  DataFrame operators (enrichment, scoring, reports)
* ``txnrisk.plans``      runnable jobs that read a table folder and return results
* ``txnrisk.streaming``  Structured Streaming jobs (Bronze, Silver, feed, alerts)
"""

__version__ = "0.1.0"
