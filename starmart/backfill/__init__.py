"""Backfills that rebuild the output of daily loads from the archive without replaying each day.

A load's input changes only on dates with an extract, and its watermark on any date is the latest
timestamp seen on earlier dates. A single running maximum over dates therefore determines the outcome
of every daily run, so years of history take only a few joins.

Throughout this package, `seen` rows carry the `day` they first became visible to a load and their `source_modified_at`.
Each job populates empty tables and records their final watermarks, so incremental refreshes resume from there.
"""
