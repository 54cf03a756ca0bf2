"""Data quality checks for checklist completeness and consistency."""
