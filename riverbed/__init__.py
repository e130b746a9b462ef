"""riverbed: event-stream analytics as plain functions over Spark DataFrames.

Every operator takes and returns a ``DataFrame`` (batch or streaming) and
composes with ``df.transform``. Jobs in :mod:`riverbed.plans` read the
event tables, and jobs in :mod:`riverbed.streaming` run the same logic as
Structured Streaming queries with checkpoints.
"""

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]
