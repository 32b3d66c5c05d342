"""lodgeflow: incremental dimensional modelling on Apache Spark.

The library turns raw change logs of a short-term rental marketplace
(``bookings``, ``hosts``, ``listings``) into a star schema, run by run:

* ``sources``   read staging tables with declared types, the status seed, the
  calendar spine, and a versioned table store for the warehouse layers.
* ``functions`` column expressions: date keys and parts, surrogate keys,
  revenue measures, text normalisation.
* ``operators`` reusable DataFrame operators: latest-row deduplication,
  high-water-mark filters, merge (upsert), type-2 history, point-in-time
  joins, data-quality checks, connected components.
* ``plans``     the bronze, silver, snapshot and gold layers, the quarterly
  refresh that composes them, and reports over the result.
* ``streaming`` Structured Streaming versions of the ingestion and upsert.
"""

__version__ = "0.1.0"
