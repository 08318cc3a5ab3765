"""The warehouse and the jobs that load and maintain it."""
