"""ETL jobs that load source files into a validated summary table, queryable by name."""
