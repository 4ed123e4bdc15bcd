"""Jobs: load, upsert, model build, tests and the daily refresh."""
