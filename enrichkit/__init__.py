"""enrichkit: flight-disruption analytics and table enrichment on Spark.

The package turns a handful of per-call lookup tools (flight search, postal-code
geocoding, daily weather, invoice field extraction) into DataFrame jobs that
answer whole tables of questions at once:

* ``sources``    declared schemas and readers for the stored tables and feeds
* ``functions``  Column expressions shared by many jobs (disruption tests,
                 code normalisation, strict date and JSON parsing)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      complete jobs that read a folder of tables and return a result
* ``streaming``  Structured Streaming versions of the table-maintenance jobs
"""

__version__ = "0.1.0"
