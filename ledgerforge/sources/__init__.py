"""Readers and writers at the edges: tables, the delivery manifest, CSV ingest and extracts."""
