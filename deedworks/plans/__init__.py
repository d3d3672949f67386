"""Built-in reports: functions that take a SparkSession and a directory of input tables.

Reports that persist data also take ``output_dir``, which defaults to a session-scoped scratch
directory. Each ``*_sql`` module implements the corresponding module's reports in plain DuckDB
SQL, which the tests use as a reference.
"""
