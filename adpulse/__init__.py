"""adpulse: click-through-rate preparation, features and models for search-ad logs on Spark.

The package is a set of DataFrame -> DataFrame functions and pyspark.ml pipelines:

* ``sources``   - typed reads of delivered log lines, lookups and text hand-over files;
* ``functions`` - column expressions (whole-number parsing, click rates, null-safe keys);
* ``operators`` - pair ranking, lookup enrichment, rate features, reports, data-quality
                  checks, approximate sketches, sampling, encoding and the forest model;
* ``plans``     - the staged batch pipelines and one job per named query, each taking
                  ``(spark, data_dir)``;
* ``streaming`` - Structured Streaming ingestion and running aggregates.
"""

__version__ = "0.1.0"
