"""Source readers for the order system: archived Parquet extracts, a live database, and text dumps."""
