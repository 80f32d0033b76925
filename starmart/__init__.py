"""starmart: a PySpark library that turns a music service's raw JSON activity log and song
catalogue into an analytics-ready star schema, checks it, and reports on it.

Sub-packages:

* ``functions``  column expressions (epoch conversions, calendar parts, keys, text widths, JSON values)
* ``sources``    readers: parquet tables, JSON files, raw log lines and catalogue files
* ``sinks``      writers: overwrite, append, partitioned, sorted and bucketed parquet, gated replace
* ``operators``  DataFrame-to-DataFrame building blocks: dimensions, facts, checks, reports
* ``plans``      end-to-end batch jobs of the three load profiles (warehouse, lake, hourly)
* ``streaming``  Structured Streaming jobs over arriving log files
"""

__version__ = "0.1.0"
