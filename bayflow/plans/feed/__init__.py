"""Feed publishing and health monitoring."""
