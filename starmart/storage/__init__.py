"""Storage layer: Parquet tables with declared schemas and scratch space on the cluster's shared storage."""
