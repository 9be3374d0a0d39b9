"""DataFrame-in, DataFrame-out operators that never modify stored tables."""
