"""Jobs that compose operators into runs: the warehouse, loading, star and report refreshes, end-to-end runs."""
