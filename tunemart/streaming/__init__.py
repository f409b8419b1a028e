"""Structured Streaming jobs over landed files.

All of them read a folder of Parquet files as a file stream with a declared
schema, run with a checkpoint below the shared folder, and keep no event-time
watermark: increments follow the load date, so a late play loads normally.
``run_until_drained`` processes everything available and stops, which is how
a scheduled run (or a test) drives them; the same queries run continuously
with a processing-time trigger.
"""
