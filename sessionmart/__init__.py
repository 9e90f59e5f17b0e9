"""Session, revenue and weather analytics for several web projects, on Spark.

The package turns per-project session, event and payment tables into
per-session marts (event counts, US-dollar revenue, first successful
payments), checks and upserts ten-minute staged extracts into the
warehouse, and turns weather-service JSON into daily Parquet series.

Layout:

* ``schemas``      -- fixed table schemas, keys and length limits.
* ``runtime``      -- session settings and the shared work folder.
* ``functions``    -- column expressions (text validation, dates, money, JSON).
* ``operators``    -- DataFrame -> DataFrame building blocks.
* ``sources``      -- readers and writers (Parquet, CSV staging, JDBC, HTTP).
* ``plans``        -- multi-step batch jobs (mart refresh, batch audit).
* ``streaming``    -- Structured Streaming loads for extracts and weather.
* ``jobs``         -- one function per named query, taking (spark, tables_dir).
"""

__all__ = ["schemas", "runtime", "jobs"]
