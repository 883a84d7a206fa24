"""Named end-to-end queries over a folder of Parquet tables.

Every query is a function ``(spark, data_dir) -> DataFrame``; ``data_dir``
holds one ``<table>.parquet`` per table. Where a query's result can be
stated in plain SQL, the SQL sits beside it as a module constant named
``<QUERY>_SQL``; the tests run that SQL in DuckDB over the same files and
compare.
"""
