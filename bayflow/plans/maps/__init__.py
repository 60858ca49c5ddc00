"""Map data and facility proximity analysis."""
