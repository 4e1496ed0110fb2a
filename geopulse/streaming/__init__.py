"""Structured Streaming jobs: Bronze ingest, Silver and Gold upkeep, telemetry landing.

Every stream writes through ``foreachBatch`` into folders named by the
micro-batch id, replacing them on write. A micro-batch replayed after a
failure (Spark re-runs the last uncommitted batch from the checkpoint) thus
rewrites exactly what it wrote before: output is exactly-once per offset.
No watermark is used: late readings are kept and update their old Gold day.
"""
