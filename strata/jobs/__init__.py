"""Ready-made jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the tables
(``request_feed``, ``request_feed_wide``, ``request_items``,
``ticket_history``, ``export_marks``, ``run_calendar``, one Parquet file each)
plus keyword parameters with the defaults in ``strata.jobs.defaults``, and
returns a DataFrame. Jobs that store tables write under a fresh folder in the
session's ``spark.checkpoint.dir``.
"""
