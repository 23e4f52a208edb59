"""Structured Streaming jobs: delivery quality counts, raw-line parsing and live gap filling."""
