"""Table-level jobs: each function takes a session and a folder of lake tables
(`<root>/<name>.parquet`) and returns the job's result as a DataFrame.

SQL constants next to the jobs state the same results for DuckDB over the
same tables (registered as views under their names); the test suite runs
both and compares.
"""
