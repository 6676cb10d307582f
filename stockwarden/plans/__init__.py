"""Ready-to-run queries and jobs: functions that take `(spark, source)`, load the tables and apply the operators.

`source` is a directory of Parquet tables or `catalog:DATABASE`. Jobs that write tables also take `out`,
the output directory, which defaults to a new directory under `spark.checkpoint.dir`.

The `sql` directory holds a DuckDB reference query for each exactly defined result, which the tests compare against.
"""
