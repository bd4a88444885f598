"""airstate: aircraft state-vector analytics on Apache Spark.

The package turns saved state-vector responses and JSON topic records into a
typed, append-only observation history, and computes the dashboard figures
(headline counts, country rankings, latest observations, speed and altitude
distributions) over that history in batch and with Structured Streaming.

Layout:
    airstate.schema      field list and the schemas derived from it
    airstate.functions   Column expressions (JSON codec, text, time, buckets)
    airstate.operators   DataFrame -> DataFrame operators
    airstate.sources     table readers, the topic folder, the history store
    airstate.plans       jobs that read tables from a folder and run operators
    airstate.streaming   Structured Streaming jobs and mergeable summaries
"""

__version__ = "0.1.0"
