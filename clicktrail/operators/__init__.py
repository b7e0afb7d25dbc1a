"""Lazy DataFrame operators: enrichment, per-visitor scans, attribution, ingest checks."""
