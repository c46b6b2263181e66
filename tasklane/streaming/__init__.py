"""Structured Streaming forms of the ingest, payment and limiter jobs.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch into folders named after the batch id, replacing them when a
batch is replayed after a restart.  A batch is therefore written once no
matter how often it runs, and readers ignore batches without a marker.
"""
