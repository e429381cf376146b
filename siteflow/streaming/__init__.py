"""Structured Streaming jobs: intake, routing, per-session state, alerts and merges.

Sources are Parquet landing folders read with the declared schemas.  Sinks
are written from ``foreachBatch`` so that replaying a micro-batch after a
failure is harmless: append sinks skip keys they already hold, and upsert
sinks are change logs resolved by the latest batch per key.
"""
