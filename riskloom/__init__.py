"""riskloom: credit-risk analytics as Spark DataFrame jobs.

The package prepares application and collections modelling samples, bins and
selects features, fits points cards and machine-learning
challengers, scores portfolios, monitors drift and discrimination, and
analyses delinquency, all on Spark.

Layout:

- ``sources``: typed reads of the raw tables, ingestion jobs and sinks.
- ``functions``: column-level helpers (normalisation, hashing, quantiles).
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``plans``: whole jobs that read the raw tables from a folder.
- ``streaming``: Structured Streaming jobs over the same logic.
"""

__version__ = "0.1.0"
