"""Denormalised sales lines: file ingestion, corrections, auditing and reporting."""
