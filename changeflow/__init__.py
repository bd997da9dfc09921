"""changeflow: change-data-capture warehousing and feed analytics on Apache Spark.

The library turns a database change log (Debezium-style envelopes) into flat change rows,
typed keyed tables, daily snapshot partitions and monitoring reports, and turns raw text
feeds (device reports, timed events, word lines) into typed tables, counts and event-time
window results.  Every job is a DataFrame plan: built-in Spark SQL expressions, shuffles
on the job's own keys, and Structured Streaming where the input is a live feed.

Packages:

* ``functions``  column expressions shared by the jobs (splitting, parsing, change labels)
* ``sources``    readers for the landed tables, text folders and the table catalog
* ``operators``  reusable DataFrame -> DataFrame steps (flatten, latest-per-key, merge, ...)
* ``plans``      the batch jobs, one function per job, taking ``(spark, data_dir)``
* ``streaming``  the streaming jobs and the helpers that run them restartably
* ``sinks``      writers: JSON lines, per-table folders, topic records, partition overwrite
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks", "session"]
