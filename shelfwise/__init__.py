"""shelfwise: inventory catalog analytics on Apache Spark.

The package turns scans of a hosted inventory service (products, variants,
stock rows, folders and raw documents, landed run by run) into flat reports,
change reports between runs, folder-scoped exports and data-quality checks.

Layout:

* ``functions``  Column expressions (link ids, prices, barcodes, paths, text).
* ``operators``  DataFrame -> DataFrame building blocks (snapshots, diffs,
  folder hierarchy, entity documents, history, sketches).
* ``sources``    Readers: landed tables, saved page files, the paged REST
  collection data source, diff state files.
* ``sinks``      Writers: named exports, run-partitioned history, rotation,
  state files, table replacement.
* ``plans``      Ready queries ``f(spark, root) -> DataFrame`` over a folder of
  landed tables, one per report.
* ``streaming``  Run-by-run feeds driven by Structured Streaming.
"""

__version__ = "0.1.0"
