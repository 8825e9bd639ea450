"""DataFrame-to-DataFrame operators: cleaning, quality checks, reports and more."""
