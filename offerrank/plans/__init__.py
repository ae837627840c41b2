"""Batch jobs. Each takes a Spark session and the input table directory, and returns its result as a DataFrame.

Jobs that also write files take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each module has a companion ``<module>_sql.py`` with reference queries in plain DuckDB SQL, which the tests use to
verify the jobs' results.
"""
