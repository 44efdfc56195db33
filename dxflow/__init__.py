"""dxflow: a Spark-native data flow for diagnosis prediction.

The package takes raw intake tables to evaluated, scored predictions with
the rows staying in Spark throughout: parsing and cleaning, repeatable
train/test splits, keyed feature tables and point-in-time lookups, one-hot
encoding and logistic regression on MLlib, batch and streaming scoring, and
run and model-version history kept as ordinary tables.

Sub-packages:

- ``functions``: column expressions (name normalisation, numeric parsing,
  labels, split hashes, the lifestyle score).
- ``sources``: declared-schema readers and table writers.
- ``operators``: reusable DataFrame-to-DataFrame building blocks.
- ``plans``: end-to-end jobs, one function per job, each taking
  ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the ingest, feature merge
  and scoring jobs.
"""

__version__ = "0.1.0"
