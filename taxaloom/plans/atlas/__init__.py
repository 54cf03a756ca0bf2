"""Jobs that resolve the names in harvested atlas records against the checklist."""
