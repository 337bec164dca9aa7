"""End-to-end jobs and the standard runs, each a function of (spark, data_dir)."""
