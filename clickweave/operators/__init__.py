"""DataFrame operators: quality rules, enrichment and reports."""
