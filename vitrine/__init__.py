"""vitrine: catalogue integration for museum collections on Apache Spark.

The package turns landed crawler responses and raw catalogue exports from
several institutions into one clean artifact catalogue, a small relational
warehouse and a property graph.  Every step is a DataFrame -> DataFrame
function, so jobs compose with ``DataFrame.transform`` and run unchanged from
a laptop to a large cluster.

Layout:

* ``sources``   - reading and writing tables, landed responses, CSV exports,
                  HTML page extraction, snapshot state.
* ``functions`` - column expressions: text clean-up, date parsing, rule
                  tables, digests.
* ``operators`` - reusable table operators: gap-free ids, de-duplication,
                  ordered scans, change detection, merges, graph, translation.
* ``plans``     - end-to-end jobs taking ``(spark, tables_dir)``.
* ``streaming`` - the change-tracking job as a Structured Streaming query.
"""

__version__ = "0.1.0"
