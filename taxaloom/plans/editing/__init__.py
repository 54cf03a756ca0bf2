"""Add and delete taxa, and maintain the checklist's sort order, flags and text fields."""
