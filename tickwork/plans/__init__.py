"""Jobs: each reads its tables from a folder and returns a DataFrame.

A job function takes ``(spark, tables_dir)``; ``tables_dir`` holds one Parquet
dataset per table name (``stored_bars``, ``landed_bars``, ...). Jobs compose
the operators of :mod:`tickwork.operators` and the readers of
:mod:`tickwork.sources`; nothing is collected to the driver except a model or a
ranking of bounded size.
"""
