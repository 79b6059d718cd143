"""Statistical models fitted on the tables. Their outputs are estimates, not observed data."""
