"""Structured Streaming: landing to bronze, per-batch replica merge, streaming counts."""
