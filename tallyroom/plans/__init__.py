"""Jobs and reports, with one package per group of related tables.

In each package, ``queries`` contains the entry points that take a session and a data directory, and ``sql`` contains
the equivalent DuckDB queries that the tests compare against. The other modules work on arbitrary DataFrames or paths.
"""
