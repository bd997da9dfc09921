"""Batch jobs.  Each job is a function ``(spark, data_dir, **parameters) -> DataFrame``.

``data_dir`` is the folder holding the landed tables (``change_envelopes.parquet`` ...).
Jobs that publish files write them below the session's shared folder
(``spark.checkpoint.dir``) and return the published rows.
"""
