"""Structured Streaming versions of the load and report jobs, reading from an inbox folder.

Each job starts and returns a ``StreamingQuery``. By default it processes the available data and stops, so it can
be run from a scheduler; with ``every="1 minute"`` it keeps running at that trigger interval. When restarted with
the same output folder, it resumes from its checkpoint without losing or duplicating rows.
"""
