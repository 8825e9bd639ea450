"""folio: Spark-native cleaning, profiling and reporting for large book catalogs.

The package is a set of plain functions from DataFrames to DataFrames:

* ``folio.sources``   reading staged dumps, delimited side tables and stored snapshots
* ``folio.functions`` column expressions (tolerant date parsing, author keys, ...)
* ``folio.operators`` cleaning rules, quality checks, reports, change feeds, graphs
* ``folio.plans``     end-to-end jobs (curate, publish) and ready-made catalog queries
* ``folio.streaming`` Structured Streaming jobs for staged dumps and the edit feed
"""

__version__ = "0.1.0"
