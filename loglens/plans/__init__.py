"""Named jobs: each takes (spark, table_root) and returns a DataFrame."""
