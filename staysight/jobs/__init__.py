"""Ready-to-run jobs: each takes a Spark session and the folder of the source
tables, plus its parameters, and returns the result as a DataFrame.

``window_jobs`` answer one report window, ``batch_jobs`` answer many windows
or whole spans at once, ``maintenance_jobs`` keep current tables and
quality reports, and ``stream_jobs`` run the same work as Structured
Streaming queries.  ``reference_sql`` gives, for the jobs a plain SQL query
can state, that query (DuckDB dialect) for cross-checking.
"""
