"""Named jobs: each reads the tables of a data folder and returns a DataFrame.

A job is a function ``(spark, data_dir) -> DataFrame``.  ``data_dir`` holds
the Parquet tables (``pointer_messages.parquet``, ``cursor_positions.parquet``,
...).  Jobs wire sources to operators; all computation lives in
:mod:`pointerflow.operators`.  Where a job's result can be stated in SQL, a
DuckDB query over the same tables sits beside it as a ``*_SQL`` constant and
serves as an independent check.
"""
