"""Jobs that consume the extracts as file streams instead of loading by high-water mark.

A correction may arrive years after the original row, so state never expires. Because of its size, it
is kept in tables rather than in the state store. Every job merges micro-batches into its tables in an
idempotent, order-independent way, and can be stopped and restarted at any point.
"""
