"""Named jobs: the fact table, its map layers, reports and validations.

Each job exists in two forms: a function over DataFrames that holds the logic,
and a ``*(spark, root)`` wrapper that reads the input tables from a folder of
``<table>.parquet`` files and returns the job's DataFrame.
"""
