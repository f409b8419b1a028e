"""Listening-history analytics on Spark.

The package turns landed "recently played" payloads from a music web API into a
raw play table, builds a star schema (three type-2 history dimensions and a play
fact) from it, checks data quality at every stage and answers the reporting
queries of a listening dashboard.  Everything runs as DataFrame plans so that
Catalyst and adaptive execution choose the physical strategy.

Layout:

* ``sources``   - table readers with explicit schemas, JSON landing readers.
* ``functions`` - column expressions (play instant, Pacific date, play key, ...).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - jobs that read tables by path, run operators and write results.
* ``streaming`` - Structured Streaming versions of the load and refresh jobs.
"""

__version__ = "0.1.0"
