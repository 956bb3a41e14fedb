"""Structured Streaming versions of the ingest and monitoring jobs.

Each stream keeps its progress and state in a checkpoint folder and writes
every micro-batch into a folder named after its batch id, replacing that
folder if the batch is run again after a failure. A restart therefore resumes
where it stopped and never counts a row twice.
"""
