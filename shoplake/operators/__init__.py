"""DataFrame-in, DataFrame-out operators: cleaning, checks, revenue, ranking, cohorts, segments."""
