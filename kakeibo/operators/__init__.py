"""DataFrame-to-DataFrame operators: analytics, matching, enrichment, cascade, reports."""
