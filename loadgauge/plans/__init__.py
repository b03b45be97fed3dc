"""Jobs over stored tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

A job reads the tables it needs from ``tables_dir``, applies the operators
and, where the job persists results, writes them below the session's
``spark.checkpoint.dir`` (see ``loadgauge.session.job_folder``): a folder
the jobs claim with a marker file, so they never empty a folder they did
not write.
"""
