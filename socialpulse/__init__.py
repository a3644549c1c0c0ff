"""socialpulse: product analytics for a feed-and-messenger app, written as Spark jobs.

The package turns raw feed and message event logs into daily KPI reports, a
demographic summary table that is safe to reload, 15-minute anomaly alerts (in
batch and as a Structured Streaming job) and A/A and A/B experiment analysis.

Layout:

* ``sources``   - declared schemas, readers, validation, sinks (summary table,
  outbox, CSV export) and ad-hoc SQL over the event tables.
* ``functions`` - column expressions: ratios, age bands, 15-minute buckets,
  change labels, stable hashes, Poisson weights and p-values.
* ``operators`` - reusable DataFrame operators: as-of join, rolling bands,
  distributed ranks, two-sample tests, resampling and histograms.
* ``plans``     - the jobs themselves (reports, ETL, alerts, experiments), each
  a function of ``(spark, data_dir, **params)`` returning a DataFrame.
* ``streaming`` - the Structured Streaming jobs.
"""

__version__ = "0.1.0"
