"""Structured Streaming versions of the ingest, feature merge and scoring jobs.

Each job reads a folder of Parquet files as a stream and keeps its progress
in a checkpoint folder, so a stopped query resumes where it stopped.

- ``intake``: keeps the train and test tables current per record.
- ``lifestyle``: keeps the keyed lifestyle feature table current.
- ``scoring``: scores requests with a saved lookup model, once per request.

The ingest and merge jobs write each micro-batch as its own load of a saved table
(``dxflow.sources.loads``), named by the query's id and the micro-batch's number: a
batch replayed after a failure finds its load complete and writes nothing, or
completes it. The current table is the newest row per key over all loads, so the
result is exactly once.
"""
