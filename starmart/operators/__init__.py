"""Domain-agnostic load operators: merges, keys, versioning, constraints and joins."""
