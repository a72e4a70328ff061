"""Structured Streaming jobs that update stored tables as new files arrive.

Each job takes streaming DataFrames and returns a ``DataStreamWriter``; the caller sets the
checkpoint and trigger, and starts it. State is kept in stored tables rather than Spark's state
store, because late rows must never be dropped and the state therefore never expires.
Every job is independent of row order and idempotent when a batch is replayed.
"""
