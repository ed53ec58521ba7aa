"""stratus: weather and flight-status analytics on Apache Spark.

The package turns landed weather and airport-board API responses into
message feeds, validates and loads those feeds into staging tables, folds
flight sightings into a keyed current-state table, keeps daily API usage
counters, refreshes a star-schema warehouse idempotently (late data
included) and answers the reporting questions asked of it: hourly and daily
climate summaries, latest conditions, flight status boards, route
cancellation rates and threshold alerts.

Layout:

* ``functions``  column expressions (rounding, time parsing, JSON fields)
* ``sources``    table schemas and readers, message codecs, fetch plans,
                 versioned table folders
* ``operators``  generic DataFrame operators (latest row per key, merges,
                 surrogate keys, sized broadcast joins, integrity audit)
* ``plans``      the weather and flight data work built from them
* ``streaming``  Structured Streaming jobs over the same plans
* ``jobs``       runnable jobs taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
