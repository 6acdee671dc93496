"""tideline: change-data-capture analytics on Apache Spark.

Database change events (JSON envelopes from a log-based capture connector)
are landed as files or read from a message topic, kept as an append-only
bronze history, validated with named quality rules, applied in source order
to maintain a current replica (silver), and summarised into reports (gold).
Every operator is a DataFrame-to-DataFrame function that runs the same way in
batch and under Structured Streaming.
"""

__version__ = "0.1.0"
