"""DataFrame -> DataFrame operators: relational steps, profiling, cleaning,
features, ranks, hypothesis tests, clustering and chart tables."""
