"""Schemas and batch and streaming readers for the raw source tables."""
