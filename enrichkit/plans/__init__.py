"""Complete jobs: each reads a folder of stored tables and returns a DataFrame.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds one Parquet
table per name (``flights_br.parquet`` ...).  Jobs that must persist a table
also offer a ``write_*`` function taking an output folder.
"""
