"""End-to-end jobs: collect a run from a live catalog, profile a catalog, database or table, refresh the inventory."""
