"""Structured Streaming jobs: the continuous forms of the batch operators.

Every job reads a landing folder of Parquet files as a stream with a
declared schema and a bound on the files per micro-batch, checkpoints its
progress, and writes each micro-batch idempotently (Spark's file sink
or per-batch folders overwritten on replay), so a restart
neither loses nor repeats rows.
"""
