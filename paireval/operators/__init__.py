"""DataFrame-to-DataFrame operators: checks, leakage, scoring, metrics and selection."""
