"""ledgerml: sales analytics and tabular learning on Apache Spark.

The package is organised by layer:

* ``sources``   -- reading tables and files, writing results, saving models.
* ``functions`` -- column expressions (parsing, calendars, text, scores).
* ``operators`` -- DataFrame-to-DataFrame building blocks (cleaning, customer
  metrics, profiling, time series, features, models, evaluation).
* ``plans``     -- the named jobs: each takes ``(spark, data_dir)`` and returns
  the job's result DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
