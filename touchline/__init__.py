"""touchline: football match-data analytics on Apache Spark.

Raw match-feed JSON lands in a bronze store, is flattened into typed silver
tables (competitions, matches, events, lineups) with dead-letter and
rejected-row tables, and is aggregated into gold team and player statistics
and a family of match, team, player and data-quality reports.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the Parquet
scans and keep the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
