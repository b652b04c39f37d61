"""triplake: a Spark-native taxi-trip lake.

Raw trip records and their two lookups move through three layers: bronze (raw
files as they land), silver (cleaned Parquet) and gold (published catalog
tables). Every step is a DataFrame transformation built from Spark's own
functions, so Catalyst prunes columns, pushes filters into the Parquet scan and
fuses the per-row work into one generated stage.
"""

__version__ = "0.1.0"
