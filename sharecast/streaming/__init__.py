"""Structured Streaming jobs: feature-file ingest, current-article upsert, per-file load audit and
continuous scoring.

Every job reads files as they land in a folder (Spark's file source, oldest first), processes
each micro-batch with the same DataFrame code as its batch form inside ``foreachBatch``, and
writes one partition per micro-batch id. Spark's checkpoint records which files each batch
holds before the batch runs, so after a stop or a crash the same batch is replayed with the
same files and overwrites its own partition: nothing is lost and nothing is written twice.
"""
