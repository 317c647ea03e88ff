"""cohortscope: survey exploration and modelling on Apache Spark.

The package turns raw student-survey forms, CSV uploads, grade feeds and
teacher forecasts into clean tables, descriptive statistics (frequencies,
means, box-plot statistics), model-ready feature vectors and random-forest
models with distributed evaluation.  Every operator takes and returns Spark
DataFrames; raw rows never travel to the Spark driver.

Layout:

* ``sources``    -- declared schemas and readers for the input tables.
* ``functions``  -- column expressions: code normalisation, CSV fields, bands.
* ``operators``  -- generic DataFrame operators (frequencies, box statistics,
  features, splits, metrics, forests, keyed upserts).
* ``plans``      -- the batch jobs and named analyses built from them.
* ``streaming``  -- Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
