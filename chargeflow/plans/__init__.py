"""Named jobs.  Each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder of parquet tables named ``<table>.parquet``.  Jobs that
write tables or run streams put them in a new folder under the session's
``spark.checkpoint.dir``.
"""
