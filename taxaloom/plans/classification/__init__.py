"""Jobs that load, summarise and predict classifications of taxonomic changes."""
