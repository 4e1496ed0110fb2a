"""geopulse: a Spark-native pipeline for device location telemetry.

Readings arrive as JSON messages and as database change envelopes. They land
untouched in a Bronze table, are flattened and validated into Silver (one row
per change event, tagged by how late it arrived) and aggregated into Gold (one
row per device and event day). Fleet reports and data tests run on those
tables. Every step is a DataFrame function built from Spark's own expressions,
so the same code runs in batch and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
