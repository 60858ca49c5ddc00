"""Jobs that populate the hourly table and derive day profiles from it."""
