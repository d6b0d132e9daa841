"""logloom: log ingestion, log metrics and per-group analytics on Spark.

The library is a set of plain functions from DataFrames to DataFrames, grouped as:

- ``sources``    readers for log tables, Kafka option sets, text lines and ledgers
- ``functions``  column expressions (UTF-8 decoding, byte sizes, adjacency parsing)
- ``operators``  batch operators (log metrics, ledger checks, rankings, graphs, sequences)
- ``streaming``  Structured Streaming jobs and replay-safe sinks
- ``plans``      named jobs that read a folder of tables and return a result
- ``cli``        runs one named batch job from the command line
- ``session``    session settings, the shared working folder and size-checked joins
"""

__version__ = "0.1.0"
