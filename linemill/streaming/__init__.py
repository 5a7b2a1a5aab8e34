"""Structured Streaming jobs that incrementally update the batch results as Parquet files arrive.

Each job stores its checkpoint and tables under one output path and resumes from there. By default
it processes the available files and returns; with `follow` it runs until stopped.

No job sets a watermark, because late rows must not be dropped. State therefore grows with the
number of distinct keys; `session.get_session` configures RocksDB as the state store.
"""
