"""wattbook: batch and streaming analytics for a school energy-efficiency grant programme.

The package turns raw programme extracts and utility meter data into curated tables and
reporting marts with Spark DataFrames:

* ``sources``   - readers and writers: Parquet tables, tab-separated files, meter XML, JDBC.
* ``functions`` - column expressions (site codes, reading dates, fiscal years, amounts, digests).
* ``operators`` - reusable relational steps (approved plans, staging, graph iterations).
* ``plans``     - the jobs: marts, reports, data-quality checks and pipeline runs.
* ``streaming`` - Structured Streaming versions of the reading jobs.
"""

__all__ = ["session", "schemas", "sources", "functions", "operators", "plans", "streaming"]
