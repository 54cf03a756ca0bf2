"""Jobs that track checklist changes across releases."""
