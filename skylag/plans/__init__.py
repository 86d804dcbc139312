"""Complete jobs over a folder of tables.

Each public job is a function of ``(spark, tables_dir)`` that reads the tables
it needs from ``tables_dir``, runs with the parameters documented beside it and
returns the job's result as a DataFrame.  Jobs that write (stores, exports,
outboxes) write under the shared work folder (``spark.checkpoint.dir``) and
return what they wrote, read back.
"""
