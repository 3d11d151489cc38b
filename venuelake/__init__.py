"""venuelake: Spark analytics for a venue-rental marketplace.

The package turns the marketplace's raw tables (accounts, the venue catalogue,
page-view posts, bookings, reviews, change feeds and the API request log) into
clean tables and reports.  Every job is a plain function over DataFrames built
from Spark's own operators, so Catalyst can push filters and columns into the
Parquet scans and pick the join strategies.

Layout:

* ``sources``    fixed schemas and readers for the input tables
* ``functions``  column expressions shared by many jobs (body parsing, id rules,
                 text normalisation, URL parameters, nearest-rank percentiles)
* ``operators``  the DataFrame-in, DataFrame-out jobs
* ``plans``      runnable jobs of ``(spark, base_path)`` that read the tables,
                 call operators and, where a job publishes tables, write them
* ``streaming``  Structured Streaming versions of the ingestion jobs
"""

__version__ = "0.1.0"
