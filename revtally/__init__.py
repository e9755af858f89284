"""revtally: periodic reports on add-on review activity, built on Spark DataFrames.

The library turns a raw review log, a reviewer table and a list of report dates into
weekly and quarterly contribution figures, the split between staff and volunteers,
counts by risk category, and email-ready HTML reports.  Every step is a lazy
DataFrame transformation keyed by the report date, so one job renders a single
report or backfills years of them.

Subpackages:

* ``functions`` - column expressions: period arithmetic, labels, text formatting.
* ``operators`` - DataFrame to DataFrame building blocks: deduplication, the daily
  rollup, report sections, audits, approximate figures, reviewer history, models.
* ``plans`` - whole jobs: report rendering, backfills and the ``(spark, tables_dir)``
  entry points.
* ``sources`` - readers and writers: Parquet with declared schemas, tab-separated
  text, JDBC, ingestion and report files.
* ``streaming`` - Structured Streaming versions of ingestion and the weekly figures.
"""

__version__ = "0.1.0"
