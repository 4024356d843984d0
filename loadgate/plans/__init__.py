"""The loader's named jobs.

Each job is a function ``job(spark, tables_dir, **params) -> DataFrame`` that
reads the control tables it needs from ``<tables_dir>/<table>.parquet`` and
returns a lazy DataFrame.  Jobs whose result can be stated in SQL keep a
DuckDB reference query beside them (``*_SQL`` constants) that the test suite
compares against.
"""
