"""Load, clean, validate and report on retail tables with Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``sources`` readers and
writers. ``plans``, ``models`` and ``streaming`` combine them into the listing, sales and shop jobs.
"""

__version__ = "0.1.0"
