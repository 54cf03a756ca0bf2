"""I/O for workspace tables, delimited files and shared scratch storage."""
