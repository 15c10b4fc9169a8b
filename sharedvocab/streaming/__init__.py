"""Structured Streaming jobs over landed lines: ingest, live rankings and per-corpus counts."""
