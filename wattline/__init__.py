"""wattline: load-curve analytics for fleets of solar and electricity meters on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, aggregates, windows and joins, so one job covers any number of
meters.  The sub-packages are:

``sources``    reading and cleaning the landed inputs (catalog, export files, the
               readings feed, irradiance exports) and writing stored tables;
``functions``  column expressions shared by the operators (calendar parts,
               lenient parsing, white-space stripping);
``operators``  energy totals, profiles, heatmaps, data quality, fleet views and
               the production-versus-irradiance study;
``plans``      jobs that chain operators and store their outputs;
``streaming``  Structured Streaming versions of the feed and export ingestion;
``entrypoints`` one ``(spark, data_dir) -> DataFrame`` function per named query.
"""

SERIES_KEY = ("site_id", "measure")
