"""tidemark: change-data-capture and stream analytics on Apache Spark.

The library turns database change messages into typed change logs, routes
them by live rule tables, keeps latest-state replicas, orders changes in
event-time windows with explicit late-data handling, loads warehouse tables
with type coercion, and runs text and spatial jobs over large tables.  Every
job is a plain ``DataFrame -> DataFrame`` function built from Spark's
built-in column expressions, so the same code serves batch and streaming
input.
"""

__version__ = "0.1.0"
