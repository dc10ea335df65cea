"""DataFrame operators: enrichment, scoring, reports, star schema, checks, profiling."""
