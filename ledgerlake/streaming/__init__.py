"""Incremental jobs with Structured Streaming.

Sources are file streams with declared schemas; every query keeps a checkpoint, so a restart
resumes where it stopped and a replayed micro-batch writes the same rows again. Payment streams
keep their state in tables (event log, seen ids, transaction state), written once per micro-batch
by ``foreachBatch``; log counts use Spark's state store. No watermark is set: late rows are kept.
"""
