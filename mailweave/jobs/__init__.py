"""Jobs that transform input tables into persisted output."""
