"""Structured Streaming jobs: incremental ingest and continuously updated reports.

Sources are file streams (each file is read once, tracked in the checkpoint);
sinks are exactly-once: the Parquet file sink commits through its metadata log,
and report sinks rewrite a complete, small result per micro-batch, so a replay
after a restart writes the same rows again instead of adding to them.
"""
