"""fleetpulse: bus-fleet telemetry analytics on Apache Spark.

The package turns raw vehicle telemetry, alarm messages and broker logs into
per-vehicle sliding-window health summaries, alarm feeds, time-series
documents, dashboard rows and data-quality reports. Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code runs on a laptop and on a large cluster, in batch and, where the
semantics allow, in Structured Streaming.

Layout:
    functions/  column expressions (event time, JSON, number formatting)
    sources/    table, broker-log and text readers
    sinks/      writers for topics, text part files and time-series tables
    operators/  reusable DataFrame transformations
    streaming/  Structured Streaming jobs
    plans/      end-to-end jobs over a data folder, one per report
"""

__version__ = "0.1.0"
