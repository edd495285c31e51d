"""essflow: Spark jobs for battery-storage station telemetry.

The library decodes device readings and raw device messages, splits alarms from
measurements, grades alarms, pivots readings into wide per-device rows, tracks each
station's latest gateway connection and writes the routed results to partitioned
tables. Every operator is a function from DataFrame to DataFrame, so the same code
runs in batch jobs and in Structured Streaming queries.
"""

__version__ = "0.1.0"
