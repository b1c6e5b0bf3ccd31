"""Structured Streaming jobs: continuous Bronze ingest, Silver validation and monitors."""
