"""Jobs that build and refresh the warehouse, run by a scheduler or manually."""
