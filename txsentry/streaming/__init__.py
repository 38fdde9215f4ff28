"""Structured Streaming jobs: ingest sinks, stateful deduplication and alerting.

Every sink that writes from ``foreachBatch`` writes the micro-batch into its
own ``batch_id`` partition with dynamic partition overwrite, so a batch that
is replayed after a failure replaces its own earlier output instead of
adding to it. Together with Spark's checkpointed offsets and state this
gives each sink exactly-once results.
"""
