"""Sinks: Parquet tables with keyed upserts, and scratch storage in the checkpoint directory."""
