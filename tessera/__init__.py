"""tessera: batch reporting jobs for a health-plan operator, built on Spark DataFrames.

The package turns operational tables (enrolment, members, claims, revenue, rides)
into reporting tables: monthly screening cohorts and status, contract dimensions,
claim-cost and revenue facts, ride summaries and season leaderboards.

Layout:

* ``functions`` - column expressions (text, dates, numbers, keys) and business rules.
* ``operators`` - DataFrame-to-DataFrame building blocks: lookups, joins, ranking,
  aggregation helpers, profiling and connected components.
* ``sources``   - readers and writers: Parquet tables, trailing-month scans, CSV and
  workbook folders, JDBC, partition-replacing sinks and schema conformance.
* ``plans``     - the reporting dataflows, one module per business area.
* ``streaming`` - incremental versions of some dataflows on Structured Streaming.
* ``jobs``      - runnable jobs: ``(spark, tables_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
