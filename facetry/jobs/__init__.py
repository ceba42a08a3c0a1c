"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder holding the input tables (one
``<name>.parquet`` per table) and returns a lazy DataFrame. Jobs that write
keep their files in a fresh folder under the session's shared checkpoint
folder, so they can run repeatedly and in any order.
"""
