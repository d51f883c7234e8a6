"""sharecast: profile, clean and model news-article share counts on Spark.

The package is a set of plain functions over Spark DataFrames:

* ``sources``    reading the article tables and parsing raw feature files;
* ``functions``  column expressions (integer truncation, keyed buckets, flag decoding, tiers);
* ``operators``  reusable DataFrame operators (cleaning, audits, splits, features, models, metrics);
* ``plans``      end-to-end jobs that read a table folder and return a result DataFrame;
* ``streaming``  Structured Streaming versions of the ingest, upsert, audit and scoring jobs.

The caller owns the SparkSession.
"""

__version__ = "0.1.0"
