"""End-to-end jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``order_lines.parquet`` and ``products.parquet``.  Next to
most jobs an ``*_SQL`` constant states the same result in plain SQL over
those tables; the tests run it with DuckDB and compare.
"""
