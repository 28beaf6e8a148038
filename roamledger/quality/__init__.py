"""Data tests, freshness checks, quarantine, and audits of the sources and marts."""
