"""Structured Streaming jobs.

A bank must not drop late-arriving data, so these jobs set no event-time watermark. Their state is
stored in warehouse tables, where it can grow, rather than in the executors' state store.
"""
