"""Batch jobs.

Each job takes a SparkSession and a data directory and returns a DataFrame. ``city`` selects the
bounding box and the grid. Jobs that write output take an ``out_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.

The companion ``<module>_sql`` modules hold equivalent DuckDB queries, used as a reference in tests.
"""
