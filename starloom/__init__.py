"""starloom: warehouse loading and table synchronisation on Spark.

The package turns operational ERP tables (requests, requisitions, approval
steps, purchase orders, stock movements, code tables) into star schemas for
purchasing, inventory and maintenance, and keeps tables in step between
systems by mirroring, appending new keys or replacing a period.

Layout:

* ``functions``  column expressions: text cleaning, code comparison, dates,
  fingerprints.
* ``operators``  DataFrame-to-DataFrame building blocks: renames, filters,
  lookups, aggregates, change sets and their application.
* ``sources``    readers and writers: the ERP table reader with declared
  schemas, partitioned query scans, the delimited exchange format and
  versioned warehouse tables.
* ``plans``      the dimensions, facts and sync jobs composed from the above.
* ``streaming``  continuous append of arriving rows with Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
