"""brierworks: forecast-calibration analytics for prediction-market snapshots on Spark.

The package lands JSON snapshots of events and markets, types and deduplicates
them, checks their quality, assigns each market a category and scores market
prices against outcomes (Brier scores, reliability tables, recalibration).

Layout:

- ``functions``  Column builders: payload typing, ticker rules, scoring maths.
- ``operators``  DataFrame -> DataFrame building blocks (staging, scoring,
  aggregates, quality checks, history, recalibration, sketches).
- ``sources``    Readers and writers of the raw tables, pages and NDJSON.
- ``plans``      Jobs that run over a folder of tables: ``fn(spark, root)``.
- ``streaming``  Structured Streaming jobs over snapshot logs and landing files.
"""

__version__ = "0.1.0"
