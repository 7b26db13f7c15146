"""Named queries: functions that take a SparkSession and an input folder and return a DataFrame.

Queries that write tables also take an `output` folder, which defaults to a new folder under
`spark.checkpoint.dir`. Each module has a companion `<module>_sql` with equivalent DuckDB SQL for
the queries that can be expressed in SQL. The tests compare query results against that SQL.
"""
