"""reviewlake: a Spark batch and streaming warehouse for a game catalogue and its reviews.

The package loads four raw inputs (games, recommendations, users and per-game
tag metadata), stages and validates them, promotes them to typed core tables and
builds analytical marts (playtime by rating, reviews by price band, playtime by
tag) plus rank statistics.  Everything is expressed with the DataFrame API so
that Catalyst and adaptive query execution choose the physical plan.

Layout:

* ``functions``  column expressions (parsing, rounding, price bands, JSON records)
* ``sources``    readers for Parquet inputs, CSV, JSON Lines and JDBC
* ``sinks``      table refresh, typed load, append, insert-ignore, CSV and JDBC writers
* ``operators``  reusable DataFrame -> DataFrame steps (cleaning, first-per-key, ranks)
* ``plans``      the jobs: staging, core promotion, marts, reports and full refresh
* ``streaming``  Structured Streaming versions of the staging and counting jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
