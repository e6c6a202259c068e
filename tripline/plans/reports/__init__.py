"""Reports on stored logs: volume, error rates, common messages and search."""
