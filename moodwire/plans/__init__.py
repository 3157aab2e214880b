"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries run the operators and jobs on the standard tables with default settings. Jobs that write
output are given a scratch directory; call the job directly to choose its output path.
The `*_sql` modules define equivalent DuckDB queries, and the tests compare the results.
"""
