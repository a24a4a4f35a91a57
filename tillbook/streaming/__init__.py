"""Tables maintained incrementally with Structured Streaming.

These tables accept arbitrarily late data, so there are no watermarks, and streaming state is
stored in the warehouse. Each micro-batch is either appended or merged into the affected partitions.

Every batch handler is idempotent. Combined with Spark's checkpointing, this makes the results
independent of arrival order, batch boundaries and restarts.
"""
