"""Table-to-table steps of the rating workload."""
