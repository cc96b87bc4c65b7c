"""longshot: Spark jobs for football fixtures and 1X2 betting odds.

The package turns landed fixture API payloads, odds-site listing pages and
captured odds responses into two warehouse tables (``historical_odds`` and
``fixtures``), keeps them current with keyed upserts, and derives upset and
favourite analytics as long tables and as pivots by season or round.

Layout:

* ``functions``  column expressions (round numbers, upset tests, ids, codecs)
* ``sources``    readers and writers: landed tables, payload parsing, pages,
                 captured responses, the versioned table store, JDBC sinks
* ``operators``  DataFrame-to-DataFrame building blocks (joins, merges, shaping)
* ``plans``      end-to-end jobs taking ``(spark, tables_dir)``
* ``streaming``  incremental, restartable refreshes on Structured Streaming
"""

__all__ = ["session", "schemas"]
