"""Read-only audits of the source data and the loaded warehouse."""
