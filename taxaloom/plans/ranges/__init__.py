"""Jobs for the covariates and range map tables, which depend on the checklist."""
