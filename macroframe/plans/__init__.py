"""End-to-end plans: the panel build, its stored versions, incremental
refresh, point-in-time rebuilds and the named jobs."""
