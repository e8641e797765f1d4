"""Every job and report, exposed as a function of ``(spark, data_dir)`` that returns its result.

``data_dir`` is a directory as described in :mod:`skyledger.sources.dataset`. Jobs run in a scratch
warehouse and return the data they wrote, so ``data_dir`` is never modified. Where a result can be
expressed in SQL, ``sql/<name>.sql`` holds a DuckDB reference query, and the tests compare the two.
"""
