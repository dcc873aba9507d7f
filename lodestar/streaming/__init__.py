"""Structured Streaming forms of the monitors: file-source streams over the
feeds, checkpointed progress, idempotent micro-batch writes."""
