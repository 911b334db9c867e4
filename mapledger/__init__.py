"""mapledger: Spark jobs that turn collaborative map-editing history into a
daily activity fact table and the dashboard layers and reports built on it.

Inputs are four tables: ``changesets`` (one row per upload), ``planet_history``
(one row per element version), ``members`` (the roster) and ``countries``
(boundary polygons). Every job is a function from DataFrames to a DataFrame;
the ``plans`` package holds the named jobs, ``operators`` the reusable
building blocks, ``functions`` the column expressions, ``sources`` the readers
and writers, and ``streaming`` the incremental versions of the ingest jobs.
"""

__version__ = "0.1.0"
