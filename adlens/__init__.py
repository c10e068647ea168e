"""adlens: batch and streaming reporting for mobile advertising logs on Apache Spark.

The package turns raw comma-delimited ad event lines into a typed Parquet log,
keeps an app id to app name dictionary, and reports request-funnel, auction,
impression, click and spend figures by region, app and other keys.  Every job
is expressed with DataFrame / Spark SQL operations so that Catalyst plans it
and the same code runs on a laptop or on a large cluster.

Layout:
  functions/  Column expressions (number parsing, KPI rules, time parsing).
  sources/    Readers and writers (raw text, typed log, dictionary, JSON, JDBC).
  operators/  DataFrame -> DataFrame building blocks.
  plans/      Named jobs and reports that read a folder of tables.
  streaming/  Structured Streaming versions of ingest and reports.
"""

__version__ = "0.1.0"
