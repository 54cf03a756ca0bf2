"""Reconcile the checklist with the global list, the portal and the sensitive-species list."""
