"""Jobs that publish the data package and other checklist extracts."""
