"""Streaming jobs over landed files, with idempotent micro-batch sinks."""
