"""Rank customers by their propensity to accept an offer, using Apache Spark.

- ``functions``: column expressions such as bands, segments and campaign actions.
- ``operators``: DataFrame transformations and fitted stages.
- ``sources``: readers, writers and materialized tables.
- ``plans``: batch jobs that take a session and a data directory.
- ``streaming``: Structured Streaming jobs.
"""

__version__ = "0.1.0"
