"""Structured Streaming jobs: the batch cleaning rules over a file stream, checkpointed appends
and running summaries kept as per-micro-batch partial aggregates."""
