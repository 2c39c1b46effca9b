"""Structured Streaming forms of the operators: keyed state, watermarked windows, idempotent sinks."""
