"""Ingest edited sheets, checklist dumps and the global list file."""
