"""rivulet: DataFrame jobs for keyed sensor streams, a text feed and a task-list back end.

Every public function takes and returns Spark DataFrames (or Columns), so it runs the
same on a laptop and on a cluster: the work is planned by Catalyst and executed by Spark.

Sub-packages:
    sources    readers for parquet tables, text files, message topics and JDBC tables
    sinks      writers for hourly text files, message topics, JDBC tables and consoles
    functions  column expressions: tokenising, digests, trimming, JSON, text rendering
    operators  table operators: ordered scans, windows, lateness, joins, criteria,
               table changes, account checks, sketches and models
    plans      jobs that bind operators to the named input tables of a folder
    streaming  Structured Streaming forms of the operators that keep state
"""

__version__ = "0.1.0"
