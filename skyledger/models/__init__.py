"""Statistical models fitted to the observations."""
