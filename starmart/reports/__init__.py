"""Reports over the star schema. Each takes a `Star`: a stored warehouse or a view of the source."""
