"""viewtrail: Spark jobs over video-platform account exports.

The library ingests raw account exports (watch and search history as JSON
elements, comment pages as HTML, subscriptions as CSV) into validated,
key-unique Parquet tables with a quarantine of rejected items, and answers
questions about viewing habits per account and across accounts.

Layout:

* ``sources``    raw export tables and stored tables (declared schemas)
* ``functions``  column expressions: time parsing, text normal forms, widths
* ``operators``  DataFrame-to-DataFrame building blocks (parsers, key
                 deduplication, as-of lookups, sessions, graphs, sketches)
* ``plans``      end-to-end jobs: ingest, reports, account analytics
* ``streaming``  Structured Streaming versions of ingest and aggregates
"""

__version__ = "0.1.0"
