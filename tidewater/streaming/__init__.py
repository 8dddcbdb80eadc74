"""Structured Streaming jobs: image landing, fan-out, upsert, de-duplicated landing, hourly counts."""
