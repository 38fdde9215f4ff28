"""txsentry: payment-transaction monitoring on Apache Spark.

Decodes JSON payment messages from a topic, derives event time, flags
suspicious payments, keeps a validated, duplicate-free history and a
latest-version search index, answers recent-alert questions, delivers
alerts, and builds the summary tables behind monitoring dashboards.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
column expressions, so the same code serves batch tables and Structured
Streaming micro-batches.
"""

__version__ = "0.1.0"
