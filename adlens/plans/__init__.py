"""Named jobs and reports.

Each report function takes ``(spark, tables_dir)`` where ``tables_dir`` holds
the input tables as ``<name>.parquet`` and returns a DataFrame; the job
functions additionally take output locations and write to them.
"""
