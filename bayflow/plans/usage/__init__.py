"""Analysis of facility usage over time."""
