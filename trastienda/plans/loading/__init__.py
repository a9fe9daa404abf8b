"""Jobs that load staged rows into warehouse tables.

Each job takes a `Staging` directory and a `Warehouse`, validates rows against the table definitions
before writing, and is safe to rerun. Each `load_*` query runs a transform and its load against a
trial warehouse and returns the outcome of every row.
"""
