"""skylag: measure how quickly satellite data-file notices arrive, on Spark.

The library turns redundant broker feeds of file notices into a day-partitioned
observation store and answers latency questions over it:

* ``sources``   read, decode, load and export notices, log lines and the store;
* ``functions`` column expressions shared by the jobs (time parsing, latency,
  topic subscriptions, payload access);
* ``operators`` DataFrame -> DataFrame building blocks (filters, alias
  resolution, catalogs, display preparation, anchored-window dedup, scan
  monitoring, publishing and delivery reconciliation);
* ``plans``     complete jobs over a folder of tables, each a function of
  ``(spark, tables_dir)``;
* ``streaming`` the continuous forms of ingest, dedup and monitoring jobs.
"""

__version__ = "0.1.0"
