"""Structured Streaming versions of the ingest and counting jobs.

Sources are folders that receive new Parquet files; Spark's file source
records which files each micro-batch read in its checkpoint, so a restarted
query resumes with exactly the files it has not committed.

Two sink patterns give exactly-once results across stops and restarts:

* Row outputs (typed rows, quarantines) go to Spark's file sink, which
  commits each batch's files in its own metadata log; readers of the folder
  see committed batches only.
* Running counts are kept as per-batch partial aggregates appended with the
  batch id (see :mod:`tablewright.streaming.partials`).  A batch that is
  replayed after a failure writes the same partials again, and readers drop
  the repeats by (batch id, key) before merging.  No state store is needed,
  and the merge is a small aggregate over pre-aggregated rows.
"""
