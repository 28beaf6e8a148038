"""Governed metrics, defined once so that they are consistent across all dashboards."""
