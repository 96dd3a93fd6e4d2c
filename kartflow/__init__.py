"""kartflow: retail back-office analytics as composable Spark jobs.

The package turns the raw exports of an online clothing shop (order lines,
polled order documents, catalog, branch stock sheets, courier area lists,
pasted delivery lists) into the tables a shop team works from: sales
reports, basket rules, stock matching and dispatch suggestions, courier
manifests, delivery records, dispatch-shift views and per-series forecasts.

Layout:

* ``functions``  - Column -> Column building blocks (text, numbers, rules).
* ``sources``    - declared-schema readers and writers for every input table.
* ``operators``  - DataFrame -> DataFrame transformations, one per report.
* ``plans``      - named jobs of ``(spark, tables_dir)`` that read the
  tables, run the operators and, where a job lands data, write it.
* ``streaming``  - Structured Streaming versions of the live order feed.
"""

__version__ = "0.1.0"
