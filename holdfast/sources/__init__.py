"""CSV readers and tables that support upserts."""
