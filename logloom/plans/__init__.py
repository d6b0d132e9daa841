"""Named jobs: each takes ``(spark, data_dir)``, reads its tables from the folder and
returns the result DataFrame. Where a job's result can be stated in SQL, the
module keeps that statement beside it (``<NAME>_SQL``) for DuckDB, as an
independent check of the Spark plan."""
