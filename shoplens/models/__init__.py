"""Models that are fitted to data, persisted, and later applied to new rows."""
