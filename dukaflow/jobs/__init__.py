"""Named queries over a folder of input tables.

Every public function here takes ``(spark, tables_dir)``, reads the tables it
needs from ``tables_dir`` (``<name>.parquet``), runs one job and returns its
result as a DataFrame.  Jobs that write staging tables, checkpoints or a
warehouse do so in a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they read back.

Modules beside the jobs hold SQL that states the same results over DuckDB
views named after the tables (``*_SQL`` constants); the tests compare both.
"""
