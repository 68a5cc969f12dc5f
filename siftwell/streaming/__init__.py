"""Structured Streaming jobs over folders of arriving files, idempotent per
micro-batch and resumable from their checkpoints."""
