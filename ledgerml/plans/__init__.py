"""Named jobs. Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

Where a job's result can be stated exactly, a DuckDB query stating it
sits beside it as a ``*_SQL`` constant; the tests run both and compare.
"""
