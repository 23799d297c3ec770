"""starmetrics: star-schema analytics on Apache Spark.

The package turns a hospital-encounter star schema (one fact table and six
dimensions) into governed metrics, scorecards, dashboard tables, forecasts and
data-quality reports. Every operator is a lazy ``DataFrame -> DataFrame``
transformation built from Spark's own relational operators, so Catalyst plans
and distributes the work.

Layout:

* ``sources``   -- reading the star schema, raw CSV extracts, publishing tables.
* ``functions`` -- column-level helpers: exact rounding, text cleanup, dates.
* ``operators`` -- reusable table operators: joins, windows, cleaning, metric
  views, percentiles, merges, forecasting, key checks.
* ``plans``     -- the named analytical jobs, each ``(spark, tables_dir, ...)``.
* ``streaming`` -- the incremental encounter feed as a Structured Streaming job.
"""

__version__ = "0.1.0"
