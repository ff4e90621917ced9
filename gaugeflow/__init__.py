"""gaugeflow: Spark jobs for monitoring-gauge time series.

Layout:

* ``sources``    readers for the input tables and wide CSV exports;
* ``functions``  column helpers: local calendar, rounding, JSON records, exact medians;
* ``operators``  DataFrame-to-DataFrame building blocks (samples, anomalies,
  profiles, periods, peaks, rollups, quality, training, models);
* ``plans``      multi-step jobs with outputs: ingest, incremental merge,
  the training job and the table store;
* ``streaming``  Structured Streaming ingest built on the merge;
* ``jobs``       every job as a function of ``(spark, folder of input tables)``.
"""
