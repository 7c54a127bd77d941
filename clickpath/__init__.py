"""clickpath: purchase attribution for mobile-app advertising on Apache Spark.

The library turns raw app clickstream rows and billing rows into an
attribution projection (which app session, campaign and channel led to each
purchase), stores it as day-partitioned Parquet, and computes campaign and
channel metrics from it.  Every operator is a DataFrame -> DataFrame function
made of Spark's own expressions, so Catalyst plans it and the same code runs
on a laptop or a cluster.

Sub-packages:

* ``clickpath.functions`` - column functions: time parsing, attribute decoding,
  exact money sums, calendar columns.
* ``clickpath.sources``   - readers and writers (raw tables, CSV, stored projections,
  atomic Parquet publishing).
* ``clickpath.operators`` - sessionization, attribution, metrics and reports.
* ``clickpath.plans``     - end-to-end jobs and table-level entry points.
* ``clickpath.streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
