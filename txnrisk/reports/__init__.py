"""Reports on flags, customers, merchants and analyst workload."""
