"""Curate a versioned taxonomic checklist on Spark: ingest, edit, assess, reconcile and publish."""

__version__ = "0.1.0"
