"""Structured Streaming jobs over the raw reading topic.

Each ``start_*`` function takes a streaming DataFrame of topic messages (a Kafka
source or a landed topic folder) and output and checkpoint locations, and
returns the running StreamingQuery. Outputs are either exactly-once file sinks
or ``foreachBatch`` writes into a folder named by the batch id with overwrite, so
a replayed micro-batch replaces its own output instead of adding to it.
"""
