"""strata: a Spark-native pipeline for service-request tickets.

Raw ticket states arrive as Parquet landing files. They are ingested into an
append-only bronze table with Structured Streaming, cleaned and reduced to the
newest state per ticket, kept as a type-2 status history (silver), and
summarised into count reports (gold). Every step is a plain DataFrame
operator, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
