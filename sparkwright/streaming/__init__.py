"""Structured Streaming jobs: landing, windowed counts, running totals and per-window samples."""
