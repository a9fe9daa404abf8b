"""Table maintenance: repairs, schema changes, history and exports."""
