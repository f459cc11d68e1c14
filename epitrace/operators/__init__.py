"""DataFrame operators: concept registry, cohort, labs, timeline, summary and reports."""
