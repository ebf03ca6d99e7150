"""End-to-end jobs: each reads a folder of tables and returns its result DataFrame.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds one ``<table>.parquet`` dataset per
table. Jobs with parameters take them as keyword arguments with the documented defaults.
"""
