"""Batch jobs, grouped by business domain.

Every job is a function `job(spark, data, *, ...)` that returns a DataFrame. `data` is a directory
of Parquet tables or a mapping of table names to DataFrames; the keyword arguments configure the
business rules. Jobs that can be expressed in SQL have an equivalent `<job>.sql` file next to their
module.
"""
