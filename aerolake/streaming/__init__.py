"""Structured Streaming jobs: file catch-up, fact append and live aggregates."""
