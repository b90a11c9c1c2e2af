"""Named jobs over the site's tables, one function per job taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the tables as ``<name>.parquet``. Jobs that write
files put them under a fresh folder of the session's shared folder and return
what they read back. Modules keep, beside each job, SQL stating its result where
one can, which the test suite runs in DuckDB over the same tables.
"""
